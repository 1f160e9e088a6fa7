"""DuckDB SQL that states what the reports return, for checking the Spark plans.

The fragments restate the normalization rules in SQL over the tables registered as
views (fan_events, fan_lines, country_lines); each report module composes them into a
``<QUERY>_SQL`` constant next to the report's Spark code.
"""

from __future__ import annotations

# Whitespace (Unicode White_Space plus U+001C-U+001F) as an RE2 character class body.
WS_CHARS = r"\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
RACE_PAIR = r"^[^A-Za-z]*([A-Za-z]+)\P{Nd}*(\p{Nd}+)"
STANDARD_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS_CHARS}]+|[{WS_CHARS}]+$', '', 'g')"


def norm_race(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL OR {x} = '' THEN {x} "
        f"WHEN regexp_matches({x}, '{RACE_PAIR}') "
        f"THEN lower(regexp_extract({x}, '{RACE_PAIR}', 1)) || regexp_extract({x}, '{RACE_PAIR}', 2) "
        f"ELSE regexp_replace(lower({x}), '[{WS_CHARS}:_-]+', '', 'g') END"
    )


def country_key(x: str) -> str:
    return f"regexp_replace(lower({strip(f'coalesce({x}, {chr(39)}{chr(39)})')}), '[{WS_CHARS}]+', ' ', 'g')"


def excluded(x: str) -> str:
    return f"coalesce({strip(x)} = 'Other', false)"


def standard_time(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{STANDARD_TS}') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END"


def leading_date(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(substr({x}, 1, 10) AS DATE) END"


EVENT_COLUMNS = (
    "FanID, RaceID, Timestamp, ViewerLocationCountry, DeviceType, "
    "EngagementMetric_secondswatched, PredictionClicked, MerchandisingClicked"
)

CLEANED_EVENTS_CTE = f"""cleaned AS (
  SELECT FanID, {norm_race('RaceID')} AS RaceID, Timestamp, ViewerLocationCountry, DeviceType,
         EngagementMetric_secondswatched, PredictionClicked, MerchandisingClicked
  FROM fan_events
  WHERE NOT {excluded('DeviceType')}
)"""

CSV_FIELD = r""",("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)"""

COUNTRY_ROWS_CTE = f"""country_split AS (
  SELECT file_name, line_no, line,
         CASE WHEN coalesce(line, '') = '' THEN []::VARCHAR[]
              ELSE regexp_extract_all(',' || line, '{CSV_FIELD}', 1) END AS toks
  FROM country_lines
  WHERE line_no <> 1
),
country_rows AS (
  SELECT file_name, line_no,
         list_transform(toks, lambda t: CASE WHEN starts_with(t, '"')
           THEN replace(regexp_extract(t, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_extract(t, '^"(?:[^"]|"")*"(.*)$', 1)
           ELSE t END) AS f
  FROM country_split
  WHERE len(toks) = 11
),
country_parsed AS (
  SELECT file_name, line_no, f[1] AS Country, f[2] AS Capital, f[3] AS gdp_nominal_2024_busd,
         f[4] AS population_2024_millions, f[5] AS pop_growth_rate_2024_pct,
         f[6] AS life_expectancy_2024_years, f[7] AS median_age_2024_years,
         f[8] AS urban_population_2022_pct, f[9] AS Continent, f[10] AS main_official_language,
         f[11] AS Currency
  FROM country_rows
)"""

LOOKUP_CTE = f"""{COUNTRY_ROWS_CTE},
lookup AS (
  SELECT {country_key('Country')} AS country_key, Country, Capital, Continent, main_official_language, Currency
  FROM country_parsed
  QUALIFY row_number() OVER (PARTITION BY {country_key('Country')} ORDER BY file_name DESC, line_no DESC) = 1
)"""

ENRICHED_EVENTS_CTE = f"""{CLEANED_EVENTS_CTE},
{LOOKUP_CTE},
enriched AS (
  SELECT c.*, l.country_key IS NOT NULL AS matched, l.Country AS loc_country, l.Continent AS loc_continent,
         l.Capital AS loc_capital, l.main_official_language AS loc_language, l.Currency AS loc_currency
  FROM cleaned c LEFT JOIN lookup l ON {country_key('c.ViewerLocationCountry')} = l.country_key
)"""
