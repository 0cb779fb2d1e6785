-- Market-year summary after all movie performance rows are merged.
select f.market_key, t.year, sum(f.box_office_rev)::decimal(38,2) as revenue, sum(f.tickets_sold)::bigint as tickets,
       count(*)::bigint as fact_rows, max(f.loaded_at) as last_loaded_at
from fact_movie_performance f
join dim_market k on f.market_key = k.market_key
join dim_time t on f.time_key = t.time_key
group by all
