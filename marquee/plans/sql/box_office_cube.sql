-- Box office for every mix of year, region, content type and rating, with subtotals.
with f as (
    select t.year,
           array_to_string(list_transform(regexp_extract_all(lower(coalesce(nullif(trim(p.region_name, ' '), ''), 'Unknown')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as region,
           array_to_string(list_transform(regexp_extract_all(lower(coalesce(nullif(trim(m.content_type, ' '), ''), 'Unknown')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as content_type,
           upper(coalesce(nullif(trim(m.content_rating, ' '), ''), 'Unrated')) as rating,
           f.box_office_rev, f.tickets_sold, f.movie_key, f.market_key
    from fact_movie_performance f
    join dim_movie m on f.movie_key = m.movie_key
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
    left join dim_market_profile p on f.market_key = p.market_key
)
select year, region, content_type, rating, sum(box_office_rev)::decimal(38,2) as revenue,
       sum(tickets_sold)::bigint as tickets, count(distinct movie_key)::bigint as movies,
       count(distinct market_key)::bigint as markets
from f group by cube (year, region, content_type, rating)
having count(*) > 0
