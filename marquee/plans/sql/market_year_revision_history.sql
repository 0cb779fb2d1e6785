-- Rows and revenue of each market-year that had arrived by each month's end.
with f as (
    select f.market_key, t.year, f.box_office_rev as rev, f.loaded_at
    from fact_movie_performance f
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
), y as (
    select market_key, year, sum(rev) as total,
           greatest(last_day(max(loaded_at)::date), make_date(year, 12, 31)) as last
    from f group by market_key, year
), m as (
    select distinct last_day(full_date) as as_of from dim_time
    union select distinct last_day((full_date + interval 12 year)::date) from dim_time
), p as (
    select y.*, m.as_of from y join m on m.as_of between make_date(y.year, 12, 31) and y.last
), g as (
    select p.market_key, p.year, p.as_of, p.total, count(f.loaded_at) as fact_rows, sum(f.rev) as revenue
    from p left join f on f.market_key = p.market_key and f.year = p.year and f.loaded_at < p.as_of + interval 1 day
    group by all
)
select market_key, year, as_of, fact_rows::bigint as fact_rows, revenue::decimal(38,2) as revenue,
       case when total <> 0 then
         sign(revenue) * sign(total) * ((abs((revenue * 100)::hugeint) * 20000 + abs((total * 100)::hugeint))
         // (2 * abs((total * 100)::hugeint)))::double / 100 end as complete_pct
from g
