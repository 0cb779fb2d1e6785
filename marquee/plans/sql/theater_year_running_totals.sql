-- Daily revenue and attendance per theater name and city with running totals restarting each year.
with daily as (
    select th.theater_name,
           array_to_string(list_transform(
               regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as city,
           t.year, t.full_date,
           sum(o.revenue_est) as revenue, sum(o.attendance) as attendance
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    group by all
), running as (
    select *,
           sum(revenue) over w as running_revenue,
           sum(attendance) over w as running_attendance
    from daily
    window w as (partition by theater_name, year order by full_date, city nulls first
                 rows between unbounded preceding and current row)
)
select theater_name, city, year, strftime(full_date, '%Y-%m-%d') as week_start_date,
       '$' || format('{:,}', round(revenue)::hugeint) as weekly_revenue,
       '$' || format('{:,}', round(running_revenue)::hugeint) as running_year_revenue,
       format('{:,}', attendance::hugeint) as weekly_attendance,
       format('{:,}', running_attendance::hugeint) as running_year_attendance
from running
where running_revenue > 0
