-- Year-over-year revenue and attendance change of every theater.
with g as (
    select o.theater_key, t.year, sum(o.revenue_est) as revenue, sum(o.attendance) as attendance
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    group by all
), l as (
    select *, lag(revenue) over w as prior_revenue, lag(attendance) over w as prior_attendance
    from g window w as (partition by theater_key order by year)
)
select theater_key, year, revenue::decimal(38,2) as revenue, attendance::bigint as attendance,
       prior_revenue::decimal(38,2) as prior_revenue, prior_attendance::bigint as prior_attendance,
       case when prior_revenue = 0 then null else
         sign(revenue - prior_revenue)::hugeint * sign(prior_revenue)::hugeint
         * ((abs(((revenue - prior_revenue) * 100)::hugeint) * 20000 + abs((prior_revenue * 100)::hugeint))
            // (2 * abs((prior_revenue * 100)::hugeint))) end::double / 100 as revenue_growth_pct,
       case when prior_attendance = 0 then null else
         sign(attendance - prior_attendance)::hugeint * sign(prior_attendance)::hugeint
         * ((abs((attendance - prior_attendance)::hugeint) * 20000 + abs(prior_attendance::hugeint))
            // (2 * abs(prior_attendance::hugeint))) end::double / 100 as attendance_growth_pct
from l
