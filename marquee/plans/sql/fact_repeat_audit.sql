-- Exact repeated rows and grain-key collisions in each fact table.
with m as (select movie_key, time_key, market_key, count(*) as n from fact_movie_performance group by all),
     o as (select theater_key, time_key, count(*) as n from fact_theater_operations group by all),
     i as (select company_key, time_key, count(*) as n from fact_industry_metrics group by all)
select 'fact_movie_performance' as table_name, sum(n)::bigint as row_count,
       (select count(*) from (select distinct * from fact_movie_performance))::bigint as distinct_rows,
       (sum(n) - (select count(*) from (select distinct * from fact_movie_performance)))::bigint as extra_copies,
       count(*)::bigint as grain_keys, coalesce(sum(n) filter (where n > 1), 0)::bigint as shared_grain_rows
from m
union all
select 'fact_theater_operations', sum(n), (select count(*) from (select distinct * from fact_theater_operations)),
       sum(n) - (select count(*) from (select distinct * from fact_theater_operations)),
       count(*), coalesce(sum(n) filter (where n > 1), 0)
from o
union all
select 'fact_industry_metrics', sum(n), (select count(*) from (select distinct * from fact_industry_metrics)),
       sum(n) - (select count(*) from (select distinct * from fact_industry_metrics)),
       count(*), coalesce(sum(n) filter (where n > 1), 0)
from i
