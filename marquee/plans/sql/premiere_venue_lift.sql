-- Attendance of a movie's premiere venue in the two weeks around its release against its other reports.
with r as (
    select lower(trim(th.theater_name, ' ')) as venue, t.full_date, o.attendance
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    where o.attendance is not null and trim(th.theater_name, ' ') <> ''
), m as (
    select f.movie_key, lower(trim(d.theater_name, ' ')) as venue, min(t.full_date) as release_date
    from fact_movie_performance f
    join dim_movie d on f.movie_key = d.movie_key
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
    where trim(d.theater_name, ' ') <> ''
    group by all
), g as (
    select m.movie_key, m.venue, m.release_date,
           count(*) filter (near) as n, (sum(r.attendance) filter (near))::hugeint as a,
           count(*) filter (not near) as k, (sum(r.attendance) filter (not near))::hugeint as b
    from (select m.*, r.attendance, abs(r.full_date - m.release_date) <= 14 as near
          from m join r on m.venue = r.venue) r
    join m on m.movie_key = r.movie_key
    group by all
)
select movie_key, venue, release_date, n::bigint as near_reports,
       case when n > 0 then sign(a) * ((abs(a) * 200 + n) // (2 * n))::double / 100 end as near_attendance,
       case when k > 0 then sign(b) * ((abs(b) * 200 + k) // (2 * k))::double / 100 end as usual_attendance,
       case when n > 0 and k > 0 and b <> 0 then
         sign(a * k - b * n) * sign(b)
         * ((abs(a * k - b * n) * 20000 + abs(b) * n) // (2 * abs(b) * n))::double / 100 end as lift_pct
from g
