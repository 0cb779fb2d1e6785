-- Longest run of consecutive calendar quarters with a loss per company.
with q as (
    select f.company_key, t.year * 4 + t.quarter - 1 as qi, sum(f.annual_profit) as profit
    from fact_industry_metrics f
    join dim_company c on f.company_key = c.company_key
    join dim_time t on f.time_key = t.time_key
    group by all
), runs as (
    select company_key, qi, qi - row_number() over (partition by company_key order by qi) as run
    from q where profit < 0
), lengths as (
    select company_key, run, count(*) as len, min(qi) as start from runs group by all
), best as (
    select company_key, sum(len) over (partition by company_key) as loss_quarters, len, start,
           row_number() over (partition by company_key order by len desc, start) as pick
    from lengths
)
select company_key, loss_quarters::bigint as loss_quarters, len::bigint as longest_streak,
       (start // 4)::varchar || '-Q' || (start % 4 + 1)::varchar as streak_start
from best where pick = 1
