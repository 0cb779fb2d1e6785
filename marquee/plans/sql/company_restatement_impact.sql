-- Profit per company and quarter in the first and the current version of its filings.
with v as (
    select *,
           row_number() over (partition by company_key, time_key order by loaded_at,
               annual_revenue desc nulls last, annual_profit desc nulls last) as early,
           row_number() over (partition by company_key, time_key order by loaded_at desc,
               annual_revenue desc nulls last, annual_profit desc nulls last) as late
    from fact_industry_metrics
), g as (
    select a.company_key, t.year, t.quarter, count(*) as filings,
           count(*) filter (a.annual_profit is distinct from b.annual_profit) as restated,
           sum(a.annual_profit) as p0, sum(b.annual_profit) as p1
    from v a
    join v b on a.company_key = b.company_key and a.time_key = b.time_key and a.early = 1 and b.late = 1
    join dim_company c on a.company_key = c.company_key
    join dim_time t on a.time_key = t.time_key
    group by all
)
select company_key, year, quarter, filings::bigint as filings, restated::bigint as restated_filings,
       p0::decimal(38,2) as first_profit, p1::decimal(38,2) as current_profit, (p1 - p0)::decimal(38,2) as profit_change,
       case when p0 <> 0 then
         sign(p1 - p0) * ((abs(((p1 - p0) * 100)::hugeint) * 20000 + abs((p0 * 100)::hugeint))
         // (2 * abs((p0 * 100)::hugeint)))::double / 100 end as change_pct
from g
