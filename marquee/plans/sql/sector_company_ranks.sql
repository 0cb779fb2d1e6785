-- Top five companies by revenue per sector and year with profit, margin and margin rank.
with g as (
    select c.sector, c.company_name, t.year,
           sum(f.annual_revenue) as revenue, sum(f.annual_profit) as profit
    from fact_industry_metrics f
    join dim_company c on f.company_key = c.company_key
    join dim_time t on f.time_key = t.time_key
    group by all
), m as (
    select *,
           case when revenue = 0 then null else
             sign(profit)::hugeint * sign(revenue)::hugeint
             * ((abs((profit * 100)::hugeint) * 20000 + abs((revenue * 100)::hugeint))
                // (2 * abs((revenue * 100)::hugeint))) end::double / 100 as margin
    from g
), r as (
    select *,
           dense_rank() over (partition by sector, year order by revenue desc nulls first) as rr,
           dense_rank() over (partition by sector, year order by margin desc nulls last) as mr
    from m
)
select sector, company_name, year,
       '$' || format('{:,}', round(revenue)::hugeint) as annual_revenue,
       '$' || format('{:,}', round(profit)::hugeint) as annual_profit,
       margin as profit_margin_pct,
       rr::int as revenue_rank_in_sector, mr::int as margin_rank_in_sector
from r
where rr <= 5
