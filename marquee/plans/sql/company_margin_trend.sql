-- Yearly company margin, its change in points from the previous year present, and margin rank in sector.
with g as (
    select f.company_key, c.sector, t.year, sum(f.annual_revenue) as revenue, sum(f.annual_profit) as profit
    from fact_industry_metrics f
    join dim_company c on f.company_key = c.company_key
    join dim_time t on f.time_key = t.time_key
    group by all
), m as (
    select *,
           case when revenue = 0 then null else
             (sign(profit)::hugeint * sign(revenue)::hugeint
             * ((abs((profit * 100)::hugeint) * 20000 + abs((revenue * 100)::hugeint))
                // (2 * abs((revenue * 100)::hugeint))))::decimal(38,0) / 100 end as margin
    from g
)
select company_key, sector, year, revenue::decimal(38,2) as revenue, profit::decimal(38,2) as profit,
       margin::double as margin_pct,
       (margin - lag(margin) over (partition by company_key order by year))::double as margin_change,
       (dense_rank() over (partition by sector, year order by margin desc nulls last))::int as margin_rank
from m
