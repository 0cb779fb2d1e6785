-- Quarters filed, quarters missing inside the filing span, and the longest gap per company.
with q as (
    select distinct f.company_key, t.year * 4 + t.quarter - 1 as qi
    from fact_industry_metrics f
    join dim_company c on f.company_key = c.company_key
    join dim_time t on f.time_key = t.time_key
), g as (
    select *, qi - lag(qi) over (partition by company_key order by qi) - 1 as gap from q
)
select company_key,
       (min(qi) // 4)::varchar || '-Q' || (min(qi) % 4 + 1)::varchar as first_quarter,
       (max(qi) // 4)::varchar || '-Q' || (max(qi) % 4 + 1)::varchar as last_quarter,
       count(*)::bigint as quarters_filed,
       (max(qi) - min(qi) + 1 - count(*))::bigint as quarters_missing,
       coalesce(max(gap), 0)::bigint as longest_gap
from g group by company_key
