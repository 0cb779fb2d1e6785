-- Each theater's revenue rank in its city per year and the places moved since the prior calendar year.
with g as (
    select o.theater_key,
           array_to_string(list_transform(
               regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as city,
           t.year, sum(o.revenue_est) as revenue
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    where th.location_city is not null
    group by all
), r as (select *, rank() over (partition by city, year order by revenue desc nulls last) as rr from g)
select a.theater_key, a.city, a.year, a.revenue::decimal(38,2) as revenue, a.rr::int as revenue_rank,
       b.rr::int as prior_rank, (b.rr - a.rr)::int as rank_change
from r a left join r b on a.theater_key = b.theater_key and b.year = a.year - 1
