-- Daily box office of every movie with its cumulative gross to date.
with d as (
    select f.movie_key, t.full_date, sum(f.box_office_rev) as daily_revenue, sum(f.tickets_sold) as daily_tickets
    from fact_movie_performance f
    join dim_movie m on f.movie_key = m.movie_key
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
    group by all
)
select movie_key, full_date, daily_revenue::decimal(38,2) as daily_revenue, daily_tickets::bigint as daily_tickets,
       (sum(daily_revenue) over w)::decimal(38,2) as running_revenue,
       (sum(daily_tickets) over w)::bigint as running_tickets
from d
window w as (partition by movie_key order by full_date rows between unbounded preceding and current row)
