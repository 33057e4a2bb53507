-- Shared by the queries' definitions. Each takes one argument, written without parentheses.

CREATE MACRO read_instant(x) AS
CASE WHEN regexp_full_match(
    x, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]'
        || '(:[0-5][0-9]([.][0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-5][0-9])'
) THEN TRY_CAST(x AS TIMESTAMPTZ) END;

CREATE MACRO read_date(x) AS
CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(x AS DATE) END;

CREATE MACRO read_portal_date(x) AS
CASE
    WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?') THEN TRY_CAST(x AS DATE)
    WHEN regexp_full_match(x, '[0-9]{2}-[A-Z]{3}-[0-9]{4}') THEN try_strptime(x, '%d-%b-%Y')::DATE
END;

CREATE MACRO read_number(x) AS
CASE WHEN regexp_full_match(x, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(x AS DECIMAL(18, 6)) END;

CREATE MACRO read_integer(x) AS
CASE WHEN regexp_full_match(x, '-?(0|[1-9][0-9]*)') THEN TRY_CAST(x AS INTEGER) END;

CREATE MACRO utc_date(x) AS timezone('UTC', x)::DATE;

CREATE MACRO utc_month(x) AS date_trunc('month', timezone('UTC', x))::DATE;

CREATE MACRO utc_period(x) AS
(hour(timezone('UTC', x)) * 2 + minute(timezone('UTC', x)) // 30 + 1)::INTEGER;

CREATE MACRO london_date(x) AS timezone('Europe/London', x)::DATE;

CREATE MACRO london_midnight(x) AS timezone('Europe/London', x::TIMESTAMP);

CREATE MACRO minute_text(x) AS strftime(timezone('UTC', x), '%Y-%m-%dT%H:%MZ');
