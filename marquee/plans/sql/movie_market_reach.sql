-- Markets each movie played per year and the revenue share of its biggest market.
with pm as (
    select f.movie_key, t.year, f.market_key, sum(f.box_office_rev) as revenue
    from fact_movie_performance f
    join dim_movie m on f.movie_key = m.movie_key
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
    group by all
), g as (
    select movie_key, year, count(*) as markets, sum(revenue) as revenue, max(revenue) as top from pm group by all
)
select movie_key, year, markets::bigint as markets, revenue::decimal(38,2) as revenue,
       case when revenue > 0 then
         sign(top)::hugeint * ((abs((top * 100)::hugeint) * 20000 + (revenue * 100)::hugeint)
                              // (2 * (revenue * 100)::hugeint)) end::double / 100 as top_market_share_pct
from g
