-- Each city's share of all theater revenue per month, null city included.
with g as (
    select date_trunc('month', t.full_date)::date as month_start,
           array_to_string(list_transform(
               regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as city,
           sum(o.revenue_est) as revenue
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    group by all
), s as (select *, sum(revenue) over (partition by month_start) as total from g)
select month_start, city, revenue::decimal(38,2) as revenue,
       case when total = 0 then null else
         sign(revenue)::hugeint * sign(total)::hugeint
         * ((abs((revenue * 100)::hugeint) * 20000 + abs((total * 100)::hugeint))
            // (2 * abs((total * 100)::hugeint))) end::double / 100 as share_pct
from s
