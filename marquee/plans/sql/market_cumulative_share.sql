-- Market share of each year's box office and running share from the largest market down.
with totals as (
    select t.year, m.market_name, sum(f.box_office_rev) as revenue
    from fact_movie_performance f
    join dim_market m on f.market_key = m.market_key
    join dim_time t on f.time_key = t.time_key
    group by t.year, m.market_name
), running as (
    select *,
           sum(revenue) over (partition by year) as year_total,
           sum(revenue) over (partition by year order by revenue desc nulls first, market_name
                              rows between unbounded preceding and current row) as running_revenue
    from totals
)
select year, market_name,
       '$' || format('{:,}', round(revenue)::hugeint) as market_revenue,
       case when year_total = 0 then null else
         sign(revenue)::hugeint * sign(year_total)::hugeint
         * ((abs((revenue * 100)::hugeint) * 20000 + abs((year_total * 100)::hugeint))
            // (2 * abs((year_total * 100)::hugeint))) end::double / 100 as market_share_pct,
       '$' || format('{:,}', round(running_revenue)::hugeint) as running_revenue_by_rank,
       case when year_total = 0 then null else
         sign(running_revenue)::hugeint * sign(year_total)::hugeint
         * ((abs((running_revenue * 100)::hugeint) * 20000 + abs((year_total * 100)::hugeint))
            // (2 * abs((year_total * 100)::hugeint))) end::double / 100 as running_market_share_pct
from running
