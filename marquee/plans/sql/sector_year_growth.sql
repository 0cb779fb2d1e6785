-- Industry revenue, profit, margin and revenue growth per sector (case and padding merged) and year.
with g as (
    select lower(trim(c.sector, ' ')) as sector, t.year, count(distinct f.company_key) as companies,
           sum(f.annual_revenue) as revenue, sum(f.annual_profit) as profit
    from fact_industry_metrics f
    join dim_company c on f.company_key = c.company_key
    join dim_time t on f.time_key = t.time_key
    group by all
), p as (
    select *, lag(revenue) over (partition by sector order by year) as prior from g
)
select sector, year, companies::bigint as companies, revenue::decimal(38,2) as revenue, profit::decimal(38,2) as profit,
       case when revenue = 0 then null else
         sign(profit)::hugeint * sign(revenue)::hugeint
         * ((abs((profit * 100)::hugeint) * 20000 + abs((revenue * 100)::hugeint))
            // (2 * abs((revenue * 100)::hugeint))) end::double / 100 as margin_pct,
       case when prior = 0 then null else
         sign(revenue - prior)::hugeint * sign(prior)::hugeint
         * ((abs(((revenue - prior) * 100)::hugeint) * 20000 + abs((prior * 100)::hugeint))
            // (2 * abs((prior * 100)::hugeint))) end::double / 100 as revenue_growth_pct
from p
