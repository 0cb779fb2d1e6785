-- Market-year box-office totals over the whole movie performance fact.
select m.market_name, t.year, sum(f.box_office_rev)::decimal(38,2) as revenue, sum(f.tickets_sold)::bigint as tickets,
       count(*)::bigint as rows
from fact_movie_performance f
join dim_market m on f.market_key = m.market_key
join dim_time t on f.time_key = t.time_key
group by all
