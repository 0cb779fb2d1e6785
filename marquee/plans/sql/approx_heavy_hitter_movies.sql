-- Movies carrying at least one percent of a year's performance rows (exact counts).
with g as (
    select t.year, f.movie_key, count(*) as n, sum(count(*)) over (partition by t.year) as total
    from fact_movie_performance f join dim_time t on f.time_key = t.time_key
    group by t.year, f.movie_key
)
select year, movie_key, n::double as est_rows from g where n >= total * 0.01
