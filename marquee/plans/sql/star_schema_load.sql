-- Load summary of the eight warehouse tables: rows, distinct rows, rows with a null key.
select 'dim_time' as table_name, count(*)::bigint as row_count,
       (select count(*) from (select distinct * from dim_time))::bigint as distinct_row_count,
       count(*) filter (where time_key is null)::bigint as key_null_rows from dim_time
union all
select 'dim_market', count(*), (select count(*) from (select distinct * from dim_market)),
       count(*) filter (where market_key is null) from dim_market
union all
select 'dim_movie', count(*), (select count(*) from (select distinct * from dim_movie)),
       count(*) filter (where movie_key is null) from dim_movie
union all
select 'dim_theater', count(*), (select count(*) from (select distinct * from dim_theater)),
       count(*) filter (where theater_key is null) from dim_theater
union all
select 'dim_company', count(*), (select count(*) from (select distinct * from dim_company)),
       count(*) filter (where company_key is null) from dim_company
union all
select 'fact_movie_performance', count(*), (select count(*) from (select distinct * from fact_movie_performance)),
       count(*) filter (where movie_key is null or time_key is null or market_key is null) from fact_movie_performance
union all
select 'fact_theater_operations', count(*), (select count(*) from (select distinct * from fact_theater_operations)),
       count(*) filter (where theater_key is null or time_key is null) from fact_theater_operations
union all
select 'fact_industry_metrics', count(*), (select count(*) from (select distinct * from fact_industry_metrics)),
       count(*) filter (where company_key is null or time_key is null) from fact_industry_metrics
