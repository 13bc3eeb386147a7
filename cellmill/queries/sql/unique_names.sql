-- Rule on symbols(scope, position, symbol): the nth repeat of a symbol gets its nth free suffix.
WITH repeats AS (
    SELECT *, row_number() OVER (PARTITION BY scope, symbol ORDER BY position) - 1 AS nth FROM symbols
), candidates AS (
    SELECT scope, symbol, unnest(range(1, max(nth) + 1 + (
        SELECT count(*) FROM symbols s WHERE s.scope = r.scope AND starts_with(s.symbol, r.symbol || '-')))) AS suffix
    FROM repeats r WHERE nth > 0 GROUP BY scope, symbol
), free AS (
    SELECT *, row_number() OVER (PARTITION BY scope, symbol ORDER BY suffix) AS nth
    FROM candidates c
    WHERE NOT EXISTS (SELECT 1 FROM symbols s WHERE s.scope = c.scope AND s.symbol = c.symbol || '-' || c.suffix)
)
SELECT repeats.*, coalesce(symbol || '-' || suffix, symbol) AS gene
FROM repeats LEFT JOIN free USING (scope, symbol, nth)
