WITH RECURSIVE links AS (
    SELECT unnest([symbol, security_identifier]) AS code, unnest([security_identifier, symbol]) AS neighbour
    FROM fund_positions
    UNION
    SELECT unnest([isin, sedol]), unnest([sedol, isin]) FROM bond_reference
), reach AS (
    SELECT code, code AS origin FROM links WHERE code <> ''
    UNION
    SELECT neighbour, origin FROM reach JOIN links USING (code) WHERE neighbour <> ''
)
SELECT code, min(origin) AS group_code, count(*) AS group_size FROM reach GROUP BY code
