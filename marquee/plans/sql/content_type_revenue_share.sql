-- Box-office share of each content type per year, ranked.
with g as (
    select t.year,
           array_to_string(list_transform(
               regexp_extract_all(lower(coalesce(nullif(trim(m.content_type, ' '), ''), 'Unknown')),
                                  '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as content_type,
           sum(f.box_office_rev) as revenue
    from fact_movie_performance f
    join dim_movie m on f.movie_key = m.movie_key
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
    group by all
), s as (select *, sum(revenue) over (partition by year) as total from g)
select year, content_type, revenue::decimal(38,2) as revenue,
       case when total = 0 then null else
         sign(revenue)::hugeint * sign(total)::hugeint
         * ((abs((revenue * 100)::hugeint) * 20000 + abs((total * 100)::hugeint))
            // (2 * abs((total * 100)::hugeint))) end::double / 100 as share_pct,
       (dense_rank() over (partition by year order by revenue desc nulls first))::int as type_rank
from s
