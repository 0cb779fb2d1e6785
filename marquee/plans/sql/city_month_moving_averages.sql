-- Monthly city attendance and revenue with three-month moving averages and mean capacity use.
with base as (
    select date_trunc('month', t.full_date)::date as month_start,
           array_to_string(list_transform(
               regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as city,
           sum(o.attendance) as attendance, sum(o.revenue_est) as revenue,
           (sum(o.capacity_pct) * 100)::hugeint as cap_cents, count(o.capacity_pct) as cap_n
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    where th.location_city is not null
    group by all
), moving as (
    select *,
           sum(attendance) over w as att_s, count(attendance) over w as att_n,
           (sum(revenue) over w * 100)::hugeint as rev_s, count(revenue) over w as rev_n
    from base
    window w as (partition by city order by month_start rows between 2 preceding and current row)
)
select strftime(month_start, '%Y-%m') as month, city,
       format('{:,}', attendance::hugeint) as monthly_attendance,
       format('{:,.2f}', sign(att_s) * ((abs(att_s::hugeint) * 200 + att_n) // (2 * nullif(att_n, 0))) / 100.0)
           as three_month_attendance_ma,
       '$' || format('{:,}', round(revenue)::hugeint) as monthly_revenue,
       '$' || format('{:,.2f}', sign(rev_s) * ((abs(rev_s) * 2 + rev_n) // (2 * nullif(rev_n, 0))) / 100.0)
           as three_month_revenue_ma,
       (sign(cap_cents) * ((abs(cap_cents) * 2 + cap_n) // (2 * nullif(cap_n, 0))))::double / 100 as avg_capacity_pct
from moving
