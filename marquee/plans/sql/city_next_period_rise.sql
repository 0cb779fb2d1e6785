-- City reporting days whose next reported day has higher attendance, the 75 largest rises.
with daily as (
    select array_to_string(list_transform(
               regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as city,
           t.full_date,
           sum(o.attendance) as attendance,
           (sum(o.capacity_pct) * 100)::hugeint as cap_cents, count(o.capacity_pct) as cap_n
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    where th.location_city is not null
    group by all
), cap as (
    select *, (sign(cap_cents) * ((abs(cap_cents) * 2 + cap_n) // (2 * nullif(cap_n, 0))))::double / 100 as capacity
    from daily
), nxt as (
    select *,
           lead(attendance) over (partition by city order by full_date) as next_attendance,
           lead(capacity) over (partition by city order by full_date) as next_capacity
    from cap
), rises as (
    select *,
           case when attendance = 0 then null else
             sign(next_attendance - attendance)::hugeint * sign(attendance)::hugeint
             * ((abs((next_attendance - attendance)::hugeint) * 20000 + abs(attendance::hugeint))
                // (2 * abs(attendance::hugeint))) end::double / 100 as growth
    from nxt
    where next_attendance is not null and next_attendance > attendance
)
select city, strftime(full_date, '%Y-%m-%d') as week_start_date,
       format('{:,}', attendance::hugeint) as weekly_attendance,
       capacity as avg_capacity_pct,
       format('{:,}', next_attendance::hugeint) as next_period_attendance,
       next_capacity as next_period_capacity_pct,
       growth as next_period_attendance_growth_pct
from rises
order by growth desc nulls last, city, full_date
limit 75
