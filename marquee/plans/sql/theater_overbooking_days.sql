-- Days with capacity use above 100 percent per theater and month, by likely cause.
with d as (
    select o.theater_key, t.full_date, max(o.capacity_pct) as capacity,
           coalesce(bool_or(o.attendance > s.daily_seats), false) as overbooked,
           coalesce(bool_or(o.attendance <= s.daily_seats), false) as fits
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    left join dim_theater_seating s on o.theater_key = s.theater_key
    where o.capacity_pct > 100
    group by all
)
select theater_key, date_trunc('month', full_date)::date as month_start, count(*)::bigint as over_days,
       count(*) filter (overbooked)::bigint as overbooked_days,
       count(*) filter (not overbooked and fits)::bigint as sensor_fault_days,
       count(*) filter (not overbooked and not fits)::bigint as unclear_days, max(capacity) as max_capacity_pct
from d group by all
