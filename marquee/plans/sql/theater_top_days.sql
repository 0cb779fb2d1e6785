-- The three best-attended days of every theater per year, ties kept.
with d as (
    select o.theater_key, t.year, t.full_date, sum(o.attendance) as attendance
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    group by all
), r as (
    select *, dense_rank() over (partition by theater_key, year order by attendance desc) as day_rank
    from d where attendance is not null
)
select theater_key, year, full_date, attendance::bigint as attendance, day_rank::int as day_rank
from r where day_rank <= 3
