-- Market share of each year's box office and its change in points from the previous calendar year.
with g as (
    select m.market_name, t.year, sum(f.box_office_rev) as revenue
    from fact_movie_performance f
    join dim_market m on f.market_key = m.market_key
    join dim_time t on f.time_key = t.time_key
    group by all
), s as (
    select *, (revenue * 100)::hugeint as r, (sum(revenue) over (partition by year) * 100)::hugeint as tot from g
), j as (
    select a.market_name, a.year, a.revenue, a.r as r1, a.tot as t1, b.r as r0, b.tot as t0
    from s a left join s b on a.market_name = b.market_name and b.year = a.year - 1
)
select market_name, year, revenue::decimal(38,2) as revenue,
       case when t1 = 0 then null else
         sign(r1) * sign(t1) * ((abs(r1) * 2000000 + abs(t1)) // (2 * abs(t1))) end::double / 10000 as share_pct,
       case when t0 = 0 then null else
         sign(r0) * sign(t0) * ((abs(r0) * 2000000 + abs(t0)) // (2 * abs(t0))) end::double / 10000 as prior_share_pct,
       case when t1 = 0 or t0 = 0 or r1 is null or r0 is null then null else
         sign(r1 * t0 - r0 * t1) * ((abs(r1 * t0 - r0 * t1) * 2000000 + t1 * t0) // (2 * t1 * t0)) end::double / 10000
           as share_change_pts
from j
