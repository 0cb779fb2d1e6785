-- Hits and relevance of every movie's text for musical OR family OR comedy OR drama.
-- No stemmer here: each term is its list of surface forms that occur in the movie texts.
with docs as (
    select movie_key,
           regexp_extract_all(lower(concat_ws(' ', coalesce(movie_title, ''), coalesce(synopsis_text, ''),
                                              coalesce(content_type, ''), coalesce(content_rating, ''))),
                              '[\p{L}\p{N}]+') as w
    from dim_movie
), scored as (
    select movie_key,
           least(256, len(list_filter(w, lambda x: x in ('music', 'musical', 'musicals'))))
           + least(256, len(list_filter(w, lambda x: x in ('families', 'family'))))
           + least(256, len(list_filter(w, lambda x: x in ('comedies', 'comedy'))))
           + least(256, len(list_filter(w, lambda x: x in ('drama', 'dramas')))) as hits
    from docs
)
select movie_key, hits::bigint as hits, hits / 10.0 as relevance, hits > 0 as matched from scored
