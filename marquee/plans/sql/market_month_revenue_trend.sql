-- Monthly box office per market with three-month moving averages over months present.
with g as (
    select f.market_key, date_trunc('month', t.full_date)::date as month_start,
           sum(f.box_office_rev) as revenue, sum(f.tickets_sold) as tickets
    from fact_movie_performance f
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
    group by all
), w as (
    select *, (sum(revenue) over x * 100)::hugeint as rs, count(revenue) over x as rn,
              sum(tickets) over x as ts, count(tickets) over x as tn
    from g window x as (partition by market_key order by month_start rows between 2 preceding and current row)
)
select market_key, month_start, revenue::decimal(38,2) as revenue, tickets::bigint as tickets,
       ((sign(rs) * ((abs(rs) * 2 + rn) // (2 * nullif(rn, 0))))::decimal(38,0) / 100)::decimal(38,2) as revenue_ma3,
       ((sign(ts) * ((abs(ts::hugeint) * 200 + tn) // (2 * nullif(tn, 0))))::decimal(38,0) / 100)::decimal(38,2)
           as tickets_ma3
from w
