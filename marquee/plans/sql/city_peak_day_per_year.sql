-- Busiest reporting day of each city per year, earliest on ties.
with d as (
    select array_to_string(list_transform(
               regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as city,
           t.year, t.full_date, sum(o.attendance) as attendance
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    where th.location_city is not null
    group by all
), r as (
    select *, row_number() over (partition by city, year order by attendance desc nulls last, full_date) as pick,
           count(*) over (partition by city, year) as days,
           count(attendance) over (partition by city, year) as known
    from d
)
select city, year, full_date as peak_date, attendance::bigint as peak_attendance, days::bigint as days
from r where pick = 1 and known > 0
