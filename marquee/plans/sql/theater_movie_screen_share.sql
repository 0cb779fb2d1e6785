-- Share of each movie in a theater's showings and admissions per year, showings in their last version.
with v as (
    select *, row_number() over (
        partition by screening_key
        order by loaded_at desc, admissions desc nulls last, theater_key desc, movie_key desc, time_key desc) as n
    from fact_screenings
), g as (
    select v.theater_key, t.year, v.movie_key, count(*) as showings, sum(v.admissions)::hugeint as admissions
    from v
    join dim_theater th on v.theater_key = th.theater_key
    join dim_movie m on v.movie_key = m.movie_key
    join dim_time t on v.time_key = t.time_key
    where v.n = 1
    group by all
), s as (
    select *, sum(showings) over w as all_showings, sum(admissions) over w as all_admissions
    from g window w as (partition by theater_key, year)
)
select theater_key, year, movie_key, showings::bigint as showings, admissions::bigint as admissions,
       ((showings * 20000 + all_showings) // (2 * all_showings))::double / 100 as screen_share_pct,
       case when all_admissions <> 0 then
         ((admissions * 20000 + all_admissions) // (2 * all_admissions))::double / 100 end as admission_share_pct
from s
