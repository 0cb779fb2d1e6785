-- Nationwide box office per day: revenue, tickets, movies and markets playing, and rows.
select t.full_date, sum(f.box_office_rev)::decimal(38,2) as revenue, sum(f.tickets_sold)::bigint as tickets,
       count(distinct f.movie_key)::bigint as movies, count(distinct f.market_key)::bigint as markets,
       count(*)::bigint as rows
from fact_movie_performance f
join dim_movie m on f.movie_key = m.movie_key
join dim_market k on f.market_key = k.market_key
join dim_time t on f.time_key = t.time_key
group by t.full_date
