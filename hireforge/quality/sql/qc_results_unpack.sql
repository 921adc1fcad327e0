-- Works on the list of tokens. Their kinds, strung together, must spell the allowed form.
WITH tokenized AS (
    SELECT *, regexp_extract_all(results, '''\w+''|-?[0-9]+|[^ ]') AS tokens FROM qc_results
),
shaped AS (
    SELECT *, array_to_string(list_transform(tokens, lambda token: CASE
        WHEN token IN ('{', '}', ':', ',') THEN token
        WHEN regexp_full_match(token, '''\w+''') THEN 'n'
        WHEN regexp_full_match(token, '-?[0-9]+') AND TRY_CAST(token AS BIGINT) IS NOT NULL THEN '9'
        ELSE '?'
    END), '') AS shape
    FROM tokenized
),
located AS (
    SELECT *, unnest(if(
        contains(shape, '9') AND regexp_full_match(shape, '\{(n:(9|\{(n:9(,n:9)*)?\}),)*n:(9|\{(n:9(,n:9)*)?\})\}'),
        list_filter(range(1, len(tokens) + 1), lambda i: shape[i] = '9'),
        [NULL]
    )) AS place
    FROM shaped
)
SELECT name_of_test,
       if(regexp_full_match(time_of_test, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
          try_strptime(time_of_test, '%Y-%m-%d %H:%M:%S'), NULL) AS tested_at,
       CASE conclusion WHEN 'True' THEN true WHEN 'False' THEN false END AS passed,
       replace(coalesce(tokens[length(regexp_extract(shape[:place], '^(.*n):\{[^{}]*$', 1))] || '.', '')
           || tokens[place - 2], '''', '') AS metric,
       tokens[place]::BIGINT AS value
FROM located
