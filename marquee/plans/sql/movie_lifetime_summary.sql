-- Each movie's run: first and last day, active days, markets, revenue and tickets.
select f.movie_key,
       array_to_string(list_transform(
           regexp_extract_all(lower(trim(m.movie_title, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
           lambda p: upper(p[1]) || p[2:]), '') as title,
       min(t.full_date) as first_date, max(t.full_date) as last_date,
       count(distinct t.full_date)::bigint as active_days, count(distinct f.market_key)::bigint as markets,
       sum(f.box_office_rev)::decimal(38,2) as revenue, sum(f.tickets_sold)::bigint as tickets
from fact_movie_performance f
join dim_movie m on f.movie_key = m.movie_key
join dim_market k on f.market_key = k.market_key
join dim_time t on f.time_key = t.time_key
group by f.movie_key, m.movie_title
