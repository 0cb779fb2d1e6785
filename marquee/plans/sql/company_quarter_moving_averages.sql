-- Quarterly revenue and profit per company with four-quarter moving averages.
with q as (
    select c.company_name, c.sector, date_trunc('quarter', t.full_date)::date as quarter_start,
           sum(f.annual_revenue) as revenue, sum(f.annual_profit) as profit
    from fact_industry_metrics f
    join dim_company c on f.company_key = c.company_key
    join dim_time t on f.time_key = t.time_key
    group by all
), m as (
    select *,
           (sum(revenue) over w * 100)::hugeint as rs, count(revenue) over w as rn,
           (sum(profit) over w * 100)::hugeint as ps, count(profit) over w as pn
    from q
    window w as (partition by company_name order by quarter_start, sector nulls first
                 rows between 3 preceding and current row)
)
select company_name, sector,
       strftime(quarter_start, '%Y') || '-Q' || quarter(quarter_start)::varchar as quarter,
       '$' || format('{:,}', round(revenue)::hugeint) as quarter_revenue,
       '$' || format('{:,.2f}', sign(rs) * ((abs(rs) * 2 + rn) // (2 * nullif(rn, 0))) / 100.0) as four_quarter_revenue_ma,
       '$' || format('{:,}', round(profit)::hugeint) as quarter_profit,
       '$' || format('{:,.2f}', sign(ps) * ((abs(ps) * 2 + pn) // (2 * nullif(pn, 0))) / 100.0) as four_quarter_profit_ma
from m
