WITH variants(core, canonical) AS (
    VALUES ('acha', 'accha'), ('acche', 'accha'), ('achha', 'accha'), ('achhe', 'accha'), ('buraai', 'bura'),
           ('burra', 'bura'), ('bohot', 'bahut'), ('bhut', 'bahut'), ('kyaa', 'kya'), ('he', 'hai'), ('hain', 'hai'),
           ('thaa', 'tha'), ('thee', 'the'), ('or', 'aur'), ('qki', 'kyunki'), ('pr', 'par'), ('but', 'lekin'),
           ('mtlb', 'matlab'), ('maast', 'mast'), ('zabardastt', 'zabardast'), ('bekaar', 'bekar'),
           ('gandha', 'ganda'), ('pyar', 'pyaar'), ('acha-tha', 'accha tha')
),
plain AS (
    SELECT review_id,
           regexp_replace(body, '(https?://|www\.)[^{{space}}]+', ' ', 'g') AS without_links,
           regexp_replace(without_links, '@[\p{L}\p{N}_]+', ' ', 'g') AS without_mentions,
           regexp_extract_all(lower(regexp_replace(without_mentions, '#([\p{L}\p{N}_])', '\1', 'g')), '[^{{space}}]+') AS tokens
    FROM reviews
),
parts AS (
    SELECT review_id, place,
           unnest(regexp_extract(token, '^([.,!?;:"''()\[\]{}…]*)(.*?)([.,!?;:"''()\[\]{}…]*)$', ['head', 'core', 'tail']))
    FROM (SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM plain)
),
joined AS (
    SELECT review_id, string_agg(head || coalesce(canonical, core) || tail, ' ' ORDER BY place) AS words
    FROM parts LEFT JOIN variants USING (core) WHERE core != '' GROUP BY ALL
)
SELECT review_id, if(body IS NULL, NULL, coalesce(words, '')) AS clean_text FROM reviews LEFT JOIN joined USING (review_id)
