-- Slope of log tickets on log price over each market's months.
with g as (
    select f.market_key, t.year, t.month, sum(f.box_office_rev) as revenue, sum(f.tickets_sold) as tickets
    from fact_movie_performance f
    join dim_market m on f.market_key = m.market_key
    join dim_time t on f.time_key = t.time_key
    where f.box_office_rev is not null and f.tickets_sold is not null
    group by all having sum(f.box_office_rev) > 0 and sum(f.tickets_sold) > 0
), p as (
    select market_key, ln(tickets) as y, ln(revenue::double / tickets) as x from g
)
select market_key, count(*)::bigint as months,
       case when count(*) >= 3 and max(x) - min(x) > 1e-12 then
         (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x)) end as elasticity
from p group by market_key
