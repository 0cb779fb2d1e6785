-- Theater days with more people counted at the doors than reported.
with v as (
    select *, row_number() over (
        partition by screening_key
        order by loaded_at desc, admissions desc nulls last, theater_key desc, movie_key desc, time_key desc) as n
    from fact_screenings
), d as (
    select v.theater_key, t.full_date, sum(v.admissions)::bigint as door_admissions
    from v
    join dim_theater th on v.theater_key = th.theater_key
    join dim_time t on v.time_key = t.time_key
    where v.n = 1
    group by all having sum(v.admissions) > 0
), r as (
    select o.theater_key, t.full_date, sum(o.attendance)::bigint as reported_attendance
    from fact_theater_operations o join dim_time t on o.time_key = t.time_key group by all
)
select d.*, r.reported_attendance, d.door_admissions - coalesce(r.reported_attendance, 0) as missing
from d left join r on d.theater_key = r.theater_key and d.full_date = r.full_date
where r.reported_attendance is null or r.reported_attendance < d.door_admissions
