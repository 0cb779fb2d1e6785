-- Report-ready movie attributes: word-capitalised title, rating and type with defaults for blanks.
select movie_key,
       array_to_string(list_transform(
           regexp_extract_all(lower(trim(movie_title, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
           lambda p: upper(p[1]) || p[2:]), '') as title,
       coalesce(nullif(trim(content_rating, ' '), ''), 'Unrated') as rating,
       coalesce(nullif(trim(content_type, ' '), ''), 'Unknown') as content_type
from dim_movie
