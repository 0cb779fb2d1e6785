-- Top-five share and Herfindahl-Hirschman index of movie revenues per market-year.
with pm as (
    select f.market_key, t.year, f.movie_key, sum(f.box_office_rev) as revenue
    from fact_movie_performance f
    join dim_movie m on f.movie_key = m.movie_key
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
    group by all
    having sum(f.box_office_rev) > 0
), r as (
    select *, row_number() over (partition by market_key, year order by revenue desc) as pos,
           sum(revenue) over (partition by market_key, year) as total
    from pm
)
select market_key, year, count(*)::bigint as movies, any_value(total)::decimal(38,2) as total_revenue,
       sum(case when pos <= 5 then revenue end)::double / any_value(total)::double * 100 as top5_share_pct,
       sum((revenue::double / total::double) * (revenue::double / total::double)) * 10000 as hhi
from r group by market_key, year
