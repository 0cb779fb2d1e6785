-- Matching movies ranked per market and year by relevance * 100 + ln(1 + revenue), each fact row counted once per row sharing its (movie, day, market) key.
-- No stemmer here: each term is its list of surface forms that occur in the movie texts.
with docs as (
    select movie_key, movie_title, content_type, content_rating,
           regexp_extract_all(lower(concat_ws(' ', coalesce(movie_title, ''), coalesce(synopsis_text, ''),
                                              coalesce(content_type, ''), coalesce(content_rating, ''))),
                              '[\p{L}\p{N}]+') as w
    from dim_movie
), scored as (
    select *,
           least(256, len(list_filter(w, lambda x: x in ('music', 'musical', 'musicals'))))
           + least(256, len(list_filter(w, lambda x: x in ('families', 'family'))))
           + least(256, len(list_filter(w, lambda x: x in ('comedies', 'comedy'))))
           + least(256, len(list_filter(w, lambda x: x in ('drama', 'dramas')))) as hits
    from docs
), facts as (
    select *, count(*) over (partition by movie_key, time_key, market_key) as n from fact_movie_performance
), g as (
    select t.year, k.market_name,
           array_to_string(list_transform(
               regexp_extract_all(lower(trim(s.movie_title, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as production_title,
           coalesce(nullif(trim(s.content_type, ' '), ''), 'Unknown') as production_type,
           coalesce(nullif(trim(s.content_rating, ' '), ''), 'Unrated') as content_rating,
           round(max(s.hits / 10.0), 4) as semantic_relevance_score,
           sum(f.box_office_rev * f.n) as revenue, sum(f.tickets_sold * f.n) as tickets
    from facts f
    join scored s on f.movie_key = s.movie_key
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
    where s.hits > 0
    group by all
    having sum(f.box_office_rev * f.n) > 0 and sum(f.tickets_sold * f.n) > 0
), h as (
    select *, semantic_relevance_score * 100 + ln(1 + revenue::double) as hybrid from g
), r as (
    select *, dense_rank() over (partition by year, market_name order by hybrid desc, tickets desc) as rk from h
)
select year, market_name, production_title, production_type, content_rating, semantic_relevance_score,
       '$' || format('{:,}', round(revenue)::hugeint) as total_revenue,
       format('{:,}', tickets::hugeint) as total_tickets,
       round(hybrid, 4) as hybrid_score, rk::int as hybrid_rank_in_market_year
from r
where rk <= 10
order by year desc, market_name, rk, production_title, production_type, content_rating
limit 100
