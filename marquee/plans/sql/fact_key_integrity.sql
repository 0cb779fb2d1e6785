-- Orphan rows and distinct orphan keys per fact-to-dimension reference.
select 'fact_movie_performance' as fact_table, 'movie_key' as key_column,
       (select count(*) from fact_movie_performance)::bigint as fact_rows,
       count(*)::bigint as orphan_rows, count(distinct movie_key)::bigint as orphan_keys
from fact_movie_performance where movie_key not in (select movie_key from dim_movie)
union all
select 'fact_movie_performance', 'market_key', (select count(*) from fact_movie_performance), count(*),
       count(distinct market_key)
from fact_movie_performance where market_key not in (select market_key from dim_market)
union all
select 'fact_movie_performance', 'time_key', (select count(*) from fact_movie_performance), count(*),
       count(distinct time_key)
from fact_movie_performance where time_key not in (select time_key from dim_time)
union all
select 'fact_theater_operations', 'theater_key', (select count(*) from fact_theater_operations), count(*),
       count(distinct theater_key)
from fact_theater_operations where theater_key not in (select theater_key from dim_theater)
union all
select 'fact_theater_operations', 'time_key', (select count(*) from fact_theater_operations), count(*),
       count(distinct time_key)
from fact_theater_operations where time_key not in (select time_key from dim_time)
union all
select 'fact_industry_metrics', 'company_key', (select count(*) from fact_industry_metrics), count(*),
       count(distinct company_key)
from fact_industry_metrics where company_key not in (select company_key from dim_company)
union all
select 'fact_industry_metrics', 'time_key', (select count(*) from fact_industry_metrics), count(*),
       count(distinct time_key)
from fact_industry_metrics where time_key not in (select time_key from dim_time)
