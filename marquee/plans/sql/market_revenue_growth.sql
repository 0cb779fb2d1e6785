-- Year-over-year market growth, the 50 newest and fastest-growing market-years.
with totals as (
    select m.market_name, t.year,
           sum(f.box_office_rev) as revenue, sum(f.tickets_sold) as tickets
    from fact_movie_performance f
    join dim_market m on f.market_key = m.market_key
    join dim_time t on f.time_key = t.time_key
    group by m.market_name, t.year
), prior as (
    select *,
           lag(revenue) over (partition by market_name order by year) as prior_revenue,
           lag(tickets) over (partition by market_name order by year) as prior_tickets
    from totals
), growth as (
    select *,
           case when prior_revenue = 0 then null else
             sign((revenue - prior_revenue) * 100)::hugeint * sign(prior_revenue)::hugeint
             * ((abs(((revenue - prior_revenue) * 100)::hugeint) * 20000 + abs((prior_revenue * 100)::hugeint))
                // (2 * abs((prior_revenue * 100)::hugeint))) end::double / 100 as revenue_growth_pct,
           case when prior_tickets = 0 then null else
             sign(tickets - prior_tickets)::hugeint * sign(prior_tickets)::hugeint
             * ((abs((tickets - prior_tickets)::hugeint) * 20000 + abs(prior_tickets::hugeint))
                // (2 * abs(prior_tickets::hugeint))) end::double / 100 as ticket_growth_pct
    from prior
    where prior_revenue is not null
)
select market_name, year,
       '$' || format('{:,}', round(revenue)::hugeint) as annual_revenue,
       '$' || format('{:,}', round(prior_revenue)::hugeint) as prior_year_revenue,
       revenue_growth_pct,
       format('{:,}', tickets::hugeint) as annual_tickets,
       ticket_growth_pct
from growth
order by year desc, revenue_growth_pct desc nulls last, market_name
limit 50
