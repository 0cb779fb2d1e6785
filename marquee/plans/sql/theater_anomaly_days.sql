-- Theater days far from the theater's median attendance on the same day of the week.
with d as (
    select o.theater_key, t.full_date, sum(o.attendance)::bigint as attendance
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    group by all having sum(o.attendance) is not null
), u as (
    select theater_key, isodow(full_date) as dow, median(attendance) as usual from d group by all
), a as (
    select d.*, u.dow, u.usual, abs(d.attendance - u.usual) as away
    from d join u on d.theater_key = u.theater_key and isodow(d.full_date) = u.dow
), s as (
    select theater_key, dow, median(away) as spread from a group by all
)
select a.theater_key, a.full_date, a.attendance, a.usual, s.spread
from a join s on a.theater_key = s.theater_key and a.dow = s.dow
where s.spread > 0 and a.away > 4 * s.spread
