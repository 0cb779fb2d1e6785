-- Average ticket price per market and year and its change against the previous year present.
with g as (
    select f.market_key, t.year, sum(f.box_office_rev) as revenue, sum(f.tickets_sold) as tickets
    from fact_movie_performance f
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
    where f.box_office_rev is not null and f.tickets_sold is not null
    group by all
), p as (
    select *,
           case when tickets > 0 then
             ((sign(revenue) * ((abs((revenue * 100)::hugeint) * 2 + tickets) // (2 * tickets)))::decimal(38,0) / 100)
             ::decimal(38,2) end as avg_price
    from g
), l as (select *, lag(avg_price) over (partition by market_key order by year) as prior_price from p)
select market_key, year, revenue::decimal(38,2) as revenue, tickets::bigint as tickets, avg_price, prior_price,
       case when prior_price = 0 then null else
         sign(avg_price - prior_price)::hugeint * sign(prior_price)::hugeint
         * ((abs(((avg_price - prior_price) * 100)::hugeint) * 20000 + abs((prior_price * 100)::hugeint))
            // (2 * abs((prior_price * 100)::hugeint))) end::double / 100 as price_change_pct
from l
