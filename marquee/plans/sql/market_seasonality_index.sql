-- Monthly revenue of each market in percent of its mean month that year.
with g as (
    select f.market_key, t.year, t.month, sum(f.box_office_rev) as revenue
    from fact_movie_performance f
    join dim_market m on f.market_key = m.market_key
    join dim_time t on f.time_key = t.time_key
    group by all
), s as (
    select *, (revenue * 100)::hugeint as r, (sum(revenue) over w * 100)::hugeint as total, count(revenue) over w as n
    from g window w as (partition by market_key, year)
)
select market_key, year, month, revenue::decimal(38,2) as revenue,
       case when n > 0 then (sign(total) * ((2 * abs(total) + n) // (2 * n)))::decimal(38,0) / 100 end as month_mean,
       case when total > 0 then sign(r) * ((abs(r) * n * 20000 + total) // (2 * total))::double / 100 end as seasonality_index
from s
