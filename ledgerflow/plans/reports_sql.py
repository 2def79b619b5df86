"""The jobs' results stated in plain SQL (DuckDB dialect), for testing the Spark plans.

Each constant is a query over the tables registered as views under their own
names (``padron``, ``padron_tabla``, ``provincias``, ``series``). Where a job
may pick any of several rows, the SQL makes the same pick the job makes (the
largest row by the job's order), so results compare exactly.
"""

from __future__ import annotations


def lenient_int_sql(c: str) -> str:
    """The lenient integer reading of a text column (see ``lenient_int``)."""
    return (
        rf"CASE WHEN regexp_full_match({c}, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') "
        rf"THEN TRY_CAST(regexp_extract({c}, '^\s*([+-]?)', 1) || '0' || "
        rf"regexp_extract({c}, '^\s*[+-]?(\d*)', 1) AS INTEGER) END"
    )


L = lenient_int_sql("total")
YEARLY = "fichero = 'poblacion' || CAST(yr AS VARCHAR) || '.csv'"
F2024 = "fichero = 'poblacion2024.csv'"
F2025 = "fichero = 'poblacion2025.csv'"

CAST_LENIENT_SQL = f"SELECT *, {L} AS total_int FROM padron"

ADD_FIELDS_SQL = f"""
SELECT provincia, municipio, sexo, trim(total) AS total, upper(sexo) AS sexo_up,
       CAST(length(trim(total)) AS INTEGER) AS len
FROM padron WHERE {F2024}
"""

FILTER_ROWS_SQL = "SELECT * FROM padron WHERE sexo <> 'Ambos sexos'"

RENAME_COLUMN_SQL = f"SELECT provincia, municipio, sexo, total AS total_2024 FROM padron WHERE {F2024}"

EXPR_LITERAL_SQL = f"""
SELECT provincia, municipio, sexo, total, 'demography' AS domain, 'España' AS pais FROM padron WHERE {F2024}
"""

EXPR_LOAD_DATE_SQL = f"""
SELECT provincia, municipio, sexo, total, current_date AS load_date, true AS is_today FROM padron WHERE {F2024}
"""

EXPR_COMPARE_SQL = f"""
SELECT yr, provincia, municipio, sexo, total, sexo <> 'Ambos sexos' AS not_both, ({L}) > 25 AS big FROM padron
"""

EXPR_NULL_LOGIC_SQL = """
SELECT yr, provincia, municipio, sexo, total,
       provincia IS NULL OR total IS NULL AS incomplete,
       total IS NULL OR trim(total) = '' AS blank_or_null
FROM padron
"""

EXPR_SCALARS_SQL = """
SELECT yr, municipio, sexo, codigo,
       CASE WHEN strpos(municipio, ' ') > 0 THEN substr(municipio, strpos(municipio, ' ') + 1) END AS nombre,
       CASE WHEN regexp_full_match(substr(codigo, 1, 2), '[0-9]+') THEN CAST(substr(codigo, 1, 2) AS INTEGER) END
         AS prov_code,
       lower(trim(sexo)) AS sexo_norm, make_date(yr, 1, 1) AS year_start
FROM (SELECT *, split_part(municipio, ' ', 1) AS codigo FROM padron)
"""

EXPR_WINDOW_SQL = f"""
SELECT provincia, municipio, total_int,
       CAST(rank() OVER (PARTITION BY provincia ORDER BY total_int DESC NULLS LAST) AS INTEGER) AS rank_in_prov
FROM (SELECT provincia, municipio, {L} AS total_int FROM padron WHERE {F2024} AND sexo = 'Ambos sexos')
"""

EXPR_EXPLODE_SQL = """
SELECT serie_id, municipio, sexo, p.anyo AS anyo, p.valor AS valor, p.estado AS estado
FROM (SELECT serie_id, municipio, sexo, unnest(datos) AS p FROM series)
"""

EXPR_SUBQUERY_SQL = f"""
SELECT * FROM padron
WHERE {F2024} AND provincia IN (
  SELECT provincia FROM provincias WHERE comunidad = (SELECT comunidad FROM provincias WHERE prov_id = 1))
"""


def _cells(where: str = "") -> str:
    cond = f"{where} AND " if where else ""
    return ", ".join(
        f"max(CASE WHEN {cond}sexo = '{lab}' THEN {L} END) AS {name}"
        for lab, name in (("Ambos sexos", "Ambos_sexos"), ("Hombres", "Hombres"), ("Mujeres", "Mujeres"))
    )


PIVOT_VALUES_SQL = f"SELECT provincia, municipio, {_cells()} FROM padron WHERE {F2024} GROUP BY provincia, municipio"

EXPR_ADD_SQL = f"""
SELECT provincia, municipio, hombres, mujeres, CAST(hombres AS BIGINT) + CAST(mujeres AS BIGINT) AS suma
FROM (
  SELECT provincia, municipio,
         max(CASE WHEN sexo = 'Hombres' THEN {L} END) AS hombres,
         max(CASE WHEN sexo = 'Mujeres' THEN {L} END) AS mujeres
  FROM padron WHERE {F2024} GROUP BY provincia, municipio)
"""

_VIOLATION = "CAST(Ambos_sexos AS BIGINT) <> CAST(Hombres AS BIGINT) + CAST(Mujeres AS BIGINT)"

CHECK_TOTALS_SQL = f"""
SELECT * FROM (SELECT provincia, municipio, {_cells()} FROM padron WHERE {F2024} GROUP BY provincia, municipio)
WHERE {_VIOLATION}
"""

_ALL_YEARS_CELLS = f"""
SELECT yr, provincia, municipio, {_cells()} FROM padron WHERE {YEARLY} GROUP BY yr, provincia, municipio
"""

CHECK_TOTALS_ALL_YEARS_SQL = f"SELECT * FROM ({_ALL_YEARS_CELLS}) WHERE {_VIOLATION}"

VIOLATION_COUNT_SQL = f"""
SELECT y.yr, CAST(coalesce(v.n, 0) AS BIGINT) AS violations
FROM (SELECT DISTINCT yr FROM padron) y
LEFT JOIN (SELECT yr, count(*) AS n FROM ({_ALL_YEARS_CELLS}) WHERE {_VIOLATION} GROUP BY yr) v ON y.yr = v.yr
"""

_PAIRS = f"""
WITH a AS (SELECT provincia, municipio, sexo, total, 1 AS m FROM padron WHERE {F2024}),
     b AS (SELECT provincia, municipio, sexo, total, 1 AS m FROM padron WHERE {F2025})
SELECT coalesce(a.provincia, b.provincia) AS provincia, coalesce(a.municipio, b.municipio) AS municipio,
       coalesce(a.sexo, b.sexo) AS sexo, a.total AS total_a, b.total AS total_b, a.m AS in_a, b.m AS in_b
FROM a FULL OUTER JOIN b ON a.provincia = b.provincia AND a.municipio = b.municipio AND a.sexo = b.sexo
"""

JOIN_FULL_OUTER_SQL = f"""
SELECT provincia, municipio, sexo, total_a AS total_l, total_b AS total_r FROM ({_PAIRS})
"""

_KEPT = f"SELECT * FROM ({_PAIRS}) WHERE total_a IS NULL OR total_b IS NULL OR total_a <> total_b"

SNAPSHOT_DIFF_SQL = f"SELECT provincia, municipio, sexo, total_a AS total_2024, total_b AS total_2025 FROM ({_KEPT})"

FINDINGS_SAMPLE_SQL = f"""
{SNAPSHOT_DIFF_SQL}
ORDER BY provincia NULLS FIRST, municipio NULLS FIRST, sexo NULLS FIRST, total_2024 NULLS FIRST,
         total_2025 NULLS FIRST
LIMIT 20
"""

DIFF_CHANGE_COUNTS_SQL = f"""
SELECT provincia, CASE WHEN in_a IS NULL THEN 'added' WHEN in_b IS NULL THEN 'removed' ELSE 'changed' END AS change,
       count(*) AS n
FROM ({_KEPT}) GROUP BY ALL
"""

SNAPSHOT_DIFF_ALL_YEARS_SQL = f"""
WITH yrs AS (SELECT DISTINCT yr FROM padron),
     last_yr AS (SELECT max(yr) AS m FROM yrs),
     y AS (SELECT * FROM padron WHERE {YEARLY}),
     a AS (SELECT yr AS year_from, provincia, municipio, sexo, total FROM y
           WHERE yr IN (SELECT yr FROM yrs) AND yr < (SELECT m FROM last_yr)),
     b AS (SELECT yr - 1 AS year_from, provincia, municipio, sexo, total FROM y
           WHERE yr - 1 IN (SELECT yr FROM yrs) AND yr - 1 < (SELECT m FROM last_yr))
SELECT coalesce(a.year_from, b.year_from) AS year_from, coalesce(a.year_from, b.year_from) + 1 AS year_to,
       coalesce(a.provincia, b.provincia) AS provincia, coalesce(a.municipio, b.municipio) AS municipio,
       coalesce(a.sexo, b.sexo) AS sexo, a.total AS total_from, b.total AS total_to
FROM a FULL OUTER JOIN b
  ON a.year_from = b.year_from AND a.provincia = b.provincia AND a.municipio = b.municipio AND a.sexo = b.sexo
WHERE a.total IS NULL OR b.total IS NULL OR a.total <> b.total
"""

_LATEST_ORDER = "recibido DESC NULLS LAST, total DESC NULLS LAST, fichero DESC NULLS LAST"

DEDUP_BY_KEY_SQL = f"""
SELECT yr, provincia, municipio, sexo, total, fichero, recibido FROM (
  SELECT *, row_number() OVER (PARTITION BY yr, provincia, municipio, sexo ORDER BY {_LATEST_ORDER}) AS rn
  FROM padron) WHERE rn = 1
"""

LATEST_REVISION_PER_KEY_SQL = DEDUP_BY_KEY_SQL

VALUE_AS_OF_SQL = f"""
SELECT yr, provincia, municipio, sexo, total, fichero, recibido FROM (
  SELECT *, row_number() OVER (PARTITION BY yr, provincia, municipio, sexo ORDER BY {_LATEST_ORDER}) AS rn
  FROM padron WHERE recibido <= TIMESTAMP '2015-01-01 00:00:00') WHERE rn = 1
"""

GROUP_FIRST_SQL = """
SELECT yr, provincia, municipio, sexo, total, n_lines FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY yr, provincia, municipio, sexo) AS n_lines
  FROM padron
  WINDOW w AS (PARTITION BY yr, provincia, municipio, sexo ORDER BY recibido DESC NULLS LAST, total DESC NULLS LAST))
WHERE rn = 1
"""


def one_per_key_sql(lines: str, load_date: str) -> str:
    """The ``padron`` lines that meet a condition, tagged and reduced to one per key."""
    return f"""SELECT provincia, municipio, sexo, total, 'demography' AS domain, {load_date} AS load_date FROM padron
WHERE {lines}
QUALIFY row_number() OVER (PARTITION BY provincia, municipio, sexo ORDER BY total DESC NULLS LAST) = 1"""


def merged_sql(target: str, source: str) -> str:
    """``source``, with one row per key, merged into ``target``; both are names."""
    return f"""SELECT t.provincia, t.municipio, t.sexo,
       CASE WHEN s.provincia IS NULL THEN t.total ELSE s.total END AS total,
       CASE WHEN s.provincia IS NULL THEN t.domain ELSE s.domain END AS domain,
       CASE WHEN s.provincia IS NULL THEN t.load_date ELSE s.load_date END AS load_date
FROM {target} t LEFT JOIN {source} s ON t.provincia = s.provincia AND t.municipio = s.municipio AND t.sexo = s.sexo
UNION ALL
SELECT * FROM {source} s WHERE NOT EXISTS (
  SELECT 1 FROM {target} t WHERE t.provincia = s.provincia AND t.municipio = s.municipio AND t.sexo = s.sexo)"""


def merge_sql(source_date: str, lines: str = F2025) -> str:
    """The 2025 file, tagged and reduced to one line per key, merged into ``padron_tabla``."""
    return f"WITH s AS ({one_per_key_sql(lines, source_date)}) {merged_sql('padron_tabla', 's')}"


MERGE_BY_KEY_SQL = merge_sql("DATE '2026-02-01'")

PROVINCE_TOTALS_SQL = f"""
SELECT yr, provincia, sexo, count(*) AS lines, count(*) FILTER (WHERE ({L}) IS NULL) AS unparsed,
       CAST(sum({L}) AS BIGINT) AS total
FROM padron WHERE {YEARLY} GROUP BY yr, provincia, sexo
"""

REGION_TOTALS_SQL = f"""
SELECT p.yr, r.comunidad, count(*) AS lines, CAST(sum(p.v) AS BIGINT) AS total
FROM (SELECT yr, provincia, {L} AS v FROM padron WHERE {YEARLY} AND sexo = 'Ambos sexos') p
LEFT JOIN provincias r ON p.provincia = r.provincia
GROUP BY p.yr, r.comunidad
"""

_MUNI_VALUES = f"""
SELECT yr, provincia, municipio, max(v) AS total FROM (
  SELECT yr, provincia, municipio, fichero, {L} AS v FROM padron WHERE {YEARLY} AND sexo = 'Ambos sexos')
WHERE provincia IS NOT NULL AND v IS NOT NULL {{extra}}
GROUP BY yr, provincia, municipio
"""

TOP_MUNICIPIOS_SQL = f"""
SELECT yr, provincia, CAST(rk AS INTEGER) AS rank, municipio, total FROM (
  SELECT *, row_number() OVER (PARTITION BY yr, provincia ORDER BY total DESC, municipio ASC NULLS FIRST) AS rk
  FROM ({_MUNI_VALUES.format(extra='')})) WHERE rk <= 10
"""

RANK_CHANGES_SQL = f"""
SELECT provincia, municipio, rank_y1, rank_y2, rank_y1 - rank_y2 AS moved FROM (
  SELECT provincia, municipio, max(CASE WHEN yr = 2024 THEN rk END) AS rank_y1,
         max(CASE WHEN yr = 2025 THEN rk END) AS rank_y2
  FROM (SELECT *, CAST(rank() OVER (PARTITION BY yr, provincia ORDER BY total DESC) AS INTEGER) AS rk
        FROM ({_MUNI_VALUES.format(extra="AND fichero IN ('poblacion2024.csv', 'poblacion2025.csv')")}))
  GROUP BY provincia, municipio)
WHERE rank_y1 IS NOT NULL AND rank_y2 IS NOT NULL
"""

POPULATION_CHANGE_SQL = f"""
SELECT provincia, municipio, total_y1, total_y2, CAST(total_y2 AS BIGINT) - total_y1 AS change,
       CASE WHEN total_y1 <> 0 THEN CAST(CAST(total_y2 AS BIGINT) - total_y1 AS DOUBLE) / total_y1 END AS change_pct
FROM (
  SELECT provincia, municipio,
         max(CASE WHEN {F2024} AND sexo = 'Ambos sexos' THEN {L} END) AS total_y1,
         max(CASE WHEN {F2025} AND sexo = 'Ambos sexos' THEN {L} END) AS total_y2
  FROM padron WHERE ({F2024} OR {F2025}) AND provincia IS NOT NULL AND municipio IS NOT NULL
  GROUP BY provincia, municipio)
WHERE total_y1 IS NOT NULL AND total_y2 IS NOT NULL
"""

YOY_OUTLIERS_SQL = f"""
WITH v AS ({_MUNI_VALUES.format(extra='AND municipio IS NOT NULL')})
SELECT a.yr AS year_from, a.provincia, a.municipio, a.total AS total_from, b.total AS total_to,
       CAST(CAST(b.total AS BIGINT) - a.total AS DOUBLE) / a.total AS change_pct
FROM v a JOIN v b ON a.provincia = b.provincia AND a.municipio = b.municipio AND b.yr = a.yr + 1
WHERE a.total <> 0 AND abs(CAST(CAST(b.total AS BIGINT) - a.total AS DOUBLE) / a.total) > 0.5
"""

KEY_HISTORY_INTERVALS_SQL = f"""
WITH v AS (
  SELECT provincia, municipio, sexo, yr, min(total) AS total FROM padron
  WHERE {YEARLY} AND provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL
  GROUP BY provincia, municipio, sexo, yr),
f AS (
  SELECT *, CASE WHEN lag(yr) OVER w IS NULL OR yr <> lag(yr) OVER w + 1
                   OR total IS DISTINCT FROM lag(total) OVER w THEN 1 ELSE 0 END AS brk
  FROM v WINDOW w AS (PARTITION BY provincia, municipio, sexo ORDER BY yr)),
g AS (
  SELECT *, sum(brk) OVER (PARTITION BY provincia, municipio, sexo ORDER BY yr ROWS UNBOUNDED PRECEDING) AS run
  FROM f)
SELECT provincia, municipio, sexo, min(yr) AS valid_from, max(yr) AS valid_to, any_value(total) AS total
FROM g GROUP BY provincia, municipio, sexo, run
"""

MISSING_CATEGORIES_SQL = f"""
SELECT yr, provincia, municipio, missing FROM (
  SELECT yr, provincia, municipio,
         list_filter([CASE WHEN NOT coalesce(bool_or(sexo = 'Ambos sexos'), false) THEN 'Ambos sexos' END,
                      CASE WHEN NOT coalesce(bool_or(sexo = 'Hombres'), false) THEN 'Hombres' END,
                      CASE WHEN NOT coalesce(bool_or(sexo = 'Mujeres'), false) THEN 'Mujeres' END],
                     lambda x: x IS NOT NULL) AS missing
  FROM padron WHERE {YEARLY} GROUP BY yr, provincia, municipio)
WHERE len(missing) > 0
"""

QUALITY_SUMMARY_BY_YEAR_SQL = f"""
WITH y AS (SELECT * FROM padron WHERE {YEARLY}),
base AS (
  SELECT yr, count(*) AS lines, count(*) FILTER (WHERE provincia IS NULL) AS null_provincia,
         count(*) FILTER (WHERE ({L}) IS NULL) AS unparsed
  FROM y GROUP BY yr),
k AS (SELECT yr, count(*) AS keys FROM (SELECT DISTINCT yr, provincia, municipio, sexo FROM y) GROUP BY yr),
v AS (SELECT yr, count(*) AS violations FROM ({_ALL_YEARS_CELLS}) WHERE {_VIOLATION} GROUP BY yr),
m AS (SELECT yr, count(*) AS missing_groups FROM ({MISSING_CATEGORIES_SQL}) GROUP BY yr)
SELECT base.yr, base.lines, k.keys, base.null_provincia, base.unparsed,
       CAST(coalesce(v.violations, 0) AS BIGINT) AS violations,
       CAST(coalesce(m.missing_groups, 0) AS BIGINT) AS missing_groups
FROM base JOIN k ON base.yr = k.yr LEFT JOIN v ON base.yr = v.yr LEFT JOIN m ON base.yr = m.yr
"""

DUPLICATE_KEYS_REPORT_SQL = """
SELECT fichero, max(yr) AS yr, provincia, municipio, sexo, count(*) AS lines,
       count(DISTINCT total) + max(CASE WHEN total IS NULL THEN 1 ELSE 0 END) AS distinct_totals
FROM padron GROUP BY fichero, provincia, municipio, sexo HAVING count(*) > 1
"""

UNPARSABLE_TOTALS_QUARANTINE_SQL = rf"""
SELECT *, CASE WHEN total IS NULL THEN 'null'
               WHEN regexp_full_match(total, '\s*') THEN 'blank'
               WHEN regexp_full_match(total, '\s*[+-]?\d+\s*') THEN 'range'
               ELSE 'malformed' END AS reason
FROM padron WHERE ({L}) IS NULL
"""

_NORM_NAME = r"nfc_normalize(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"
_NORM_LABEL = r"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"

NORMALIZED_SNAPSHOT_DIFF_SQL = f"""
SELECT provincia, municipio, sexo, total_y1, total_y2,
       CASE WHEN NOT in1 THEN 'added' WHEN NOT in2 THEN 'removed' ELSE 'changed' END AS change
FROM (
  SELECT provincia, municipio, sexo, bool_or(fichero = 'poblacion2024.csv') AS in1,
         bool_or(fichero = 'poblacion2025.csv') AS in2,
         max(CASE WHEN fichero = 'poblacion2024.csv' THEN v END) AS total_y1,
         max(CASE WHEN fichero = 'poblacion2025.csv' THEN v END) AS total_y2
  FROM (
    SELECT {_NORM_NAME.format(c='provincia')} AS provincia, {_NORM_NAME.format(c='municipio')} AS municipio,
           {_NORM_LABEL.format(c='sexo')} AS sexo, fichero, {L} AS v
    FROM padron
    WHERE fichero IN ('poblacion2024.csv', 'poblacion2025.csv')
      AND provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL)
  GROUP BY provincia, municipio, sexo)
WHERE NOT in1 OR NOT in2 OR total_y1 IS DISTINCT FROM total_y2
"""

SERIES_FLATTEN_SQL = """
SELECT municipio, sexo, anyo AS yr, max(valor) AS valor, bool_or(estado = 'Provisional') AS provisional
FROM (
  SELECT municipio, CASE WHEN sexo = 'Total' THEN 'Ambos sexos' ELSE sexo END AS sexo,
         p.anyo AS anyo, p.valor AS valor, p.estado AS estado
  FROM (SELECT municipio, sexo, unnest(datos) AS p FROM series))
GROUP BY municipio, sexo, anyo
"""

SERIES_RECONCILE_SQL = f"""
WITH feed AS (SELECT municipio, sexo, yr, NULL::INTEGER AS f, valor, true AS in_feed, NULL::BOOLEAN AS in_file
              FROM ({SERIES_FLATTEN_SQL})),
file AS (SELECT municipio, sexo, yr, {L} AS f, NULL::DOUBLE AS valor, NULL::BOOLEAN AS in_feed, true AS in_file
         FROM padron WHERE {YEARLY} AND municipio IN (SELECT municipio FROM series)),
both_sides AS (SELECT municipio, sexo, yr, max(f) AS file_total, max(valor) AS feed_valor,
                      bool_or(in_feed) AS in_feed, bool_or(in_file) AS in_file
               FROM (SELECT * FROM feed UNION ALL SELECT * FROM file) GROUP BY municipio, sexo, yr)
SELECT * FROM (
  SELECT municipio, sexo, yr, file_total, feed_valor,
         CASE WHEN in_file IS NULL THEN 'feed_only' WHEN in_feed IS NULL THEN 'file_only'
              WHEN file_total IS NULL OR feed_valor IS NULL THEN 'null'
              WHEN CAST(file_total AS DOUBLE) <> feed_valor THEN 'mismatch' END AS status
  FROM both_sides)
WHERE status IS NOT NULL
"""

FLOW_CHAIN_SQL = f"""
SELECT 'men' AS step, provincia, municipio, sexo, total, 'demography' AS domain
FROM padron WHERE {F2024} AND sexo = 'Hombres'
UNION ALL
SELECT 'women', provincia, municipio, sexo, total, 'demography' FROM padron WHERE {F2024} AND sexo = 'Mujeres'
UNION ALL
SELECT 't', provincia, municipio, sexo, total, NULL FROM padron WHERE {F2024} AND provincia IS NULL
"""

REVISION_IMPACT_SQL = f"""
WITH main AS (
  SELECT yr, provincia, municipio, sexo, max({L}) AS main_v FROM padron WHERE {YEARLY}
  GROUP BY yr, provincia, municipio, sexo),
rev AS (
  SELECT fichero, yr, provincia, municipio, sexo, count(*) AS n, max({L}) AS rev_v FROM padron WHERE NOT ({YEARLY})
  GROUP BY fichero, yr, provincia, municipio, sexo),
paired AS (
  SELECT rev.*, main.main_v, main.yr IS NOT NULL AS in_main
  FROM rev LEFT JOIN main
    ON rev.yr IS NOT DISTINCT FROM main.yr AND rev.provincia IS NOT DISTINCT FROM main.provincia
   AND rev.municipio IS NOT DISTINCT FROM main.municipio AND rev.sexo IS NOT DISTINCT FROM main.sexo)
SELECT fichero, yr, CAST(sum(n) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN in_main THEN n ELSE 0 END) AS BIGINT) AS matched,
       CAST(sum(CASE WHEN in_main AND rev_v IS DISTINCT FROM main_v THEN n ELSE 0 END) AS BIGINT) AS changed,
       CAST(sum(CASE WHEN in_main THEN abs(CAST(rev_v AS BIGINT) - CAST(main_v AS BIGINT)) END) AS BIGINT) AS abs_change
FROM paired GROUP BY fichero, yr
"""

PROVISIONAL_CHANGES_SQL = """
WITH points AS (
  SELECT cod, actualizado, p.anyo AS anyo, p.estado AS estado, max(p.valor) AS valor
  FROM (SELECT cod, actualizado, unnest(datos) AS p FROM series_envios WHERE actualizado IS NOT NULL)
  WHERE p.anyo IS NOT NULL GROUP BY ALL),
last AS (
  SELECT * FROM points WHERE estado = 'Provisional'
  QUALIFY row_number() OVER (PARTITION BY cod, anyo ORDER BY actualizado DESC) = 1),
next AS (
  SELECT l.cod, l.anyo, d.actualizado, d.valor
  FROM last l JOIN points d ON d.cod IS NOT DISTINCT FROM l.cod AND d.anyo = l.anyo
    AND d.estado = 'Definitivo' AND d.actualizado > l.actualizado
  QUALIFY row_number() OVER (PARTITION BY l.cod, l.anyo ORDER BY d.actualizado) = 1)
SELECT l.cod, l.anyo, l.actualizado AS provisional_at, l.valor AS provisional, n.actualizado AS definitive_at,
       n.valor AS definitive,
       CASE WHEN n.actualizado IS NULL THEN 'pending' WHEN l.valor IS DISTINCT FROM n.valor THEN 'changed'
            ELSE 'confirmed' END AS status
FROM last l LEFT JOIN next n ON n.cod IS NOT DISTINCT FROM l.cod AND n.anyo = l.anyo
"""

POPULATION_PANEL_SQL = r"""
WITH counts AS (
  SELECT yr, regexp_extract(municipio, '^([0-9]+) ', 1) AS codigo, lower(trim(sexo)) AS label, recibido,
         CASE WHEN regexp_full_match(trim(total), '[0-9]+|[0-9]{1,3}(\.[0-9]{3})+')
              THEN TRY_CAST(replace(trim(total), '.', '') AS INTEGER) END AS n
  FROM padron),
latest AS (
  SELECT * FROM counts
  WHERE codigo <> '' AND n IS NOT NULL AND label IN ('ambos sexos', 'hombres', 'mujeres')
  QUALIFY row_number() OVER (PARTITION BY yr, codigo, label ORDER BY recibido DESC NULLS LAST, n DESC) = 1),
wide AS (
  SELECT yr, codigo, max(n) FILTER (label = 'ambos sexos') AS ambos_sexos, max(n) FILTER (label = 'hombres') AS hombres,
         max(n) FILTER (label = 'mujeres') AS mujeres
  FROM latest GROUP BY yr, codigo)
SELECT yr, codigo, provincia, comunidad, ambos_sexos, hombres, mujeres
FROM wide LEFT JOIN provincias ON prov_id = CAST(substr(codigo, 1, 2) AS INTEGER)
"""

_FIRST = "fichero = 'poblacion' || yr || '.csv'"
_REVISED = "fichero = 'poblacion' || yr || '_r1.csv'"

REVISED_VIOLATIONS_SQL = f"""
WITH cells AS (
  SELECT yr, provincia, municipio, sexo, max({L}) FILTER ({_FIRST}) AS a,
         CASE WHEN count(*) FILTER ({_REVISED}) > 0 THEN max({L}) FILTER ({_REVISED}) ELSE max({L}) FILTER ({_FIRST}) END AS b
  FROM padron WHERE {_FIRST} OR {_REVISED} GROUP BY yr, provincia, municipio, sexo),
groups AS (
  SELECT yr, provincia, municipio,
         max(b) FILTER (sexo = 'Ambos sexos') AS Ambos_sexos, max(b) FILTER (sexo = 'Hombres') AS Hombres,
         max(b) FILTER (sexo = 'Mujeres') AS Mujeres,
         coalesce(max(a) FILTER (sexo = 'Ambos sexos')
           <> max(a) FILTER (sexo = 'Hombres')::BIGINT + max(a) FILTER (sexo = 'Mujeres'), false) AS before,
         coalesce(max(b) FILTER (sexo = 'Ambos sexos')
           <> max(b) FILTER (sexo = 'Hombres')::BIGINT + max(b) FILTER (sexo = 'Mujeres'), false) AS after
  FROM cells GROUP BY yr, provincia, municipio)
SELECT yr, provincia, municipio, Ambos_sexos, Hombres, Mujeres,
       CASE WHEN before AND after THEN 'open' WHEN before THEN 'closed' ELSE 'raised' END AS status
FROM groups WHERE before OR after
"""

CURRENT_POINTS_SQL = """
WITH p AS (
  SELECT cod, actualizado, unnest(datos) AS d FROM series_envios WHERE actualizado IS NOT NULL),
latest AS (
  SELECT cod, d.anyo AS anyo, d.valor AS valor, coalesce(d.estado = 'Provisional', false) AS provisional, actualizado
  FROM p WHERE d.anyo IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY cod, d.anyo ORDER BY actualizado DESC) = 1)
SELECT cod, anyo, max(valor) AS valor, bool_or(provisional) AS provisional, actualizado
FROM latest GROUP BY cod, anyo, actualizado
"""

ROW_ORIGINS_SQL = """
WITH t AS (SELECT row_number() OVER () AS id, * FROM padron_tabla),
found AS (
  SELECT t.id, l.yr, l.total IS NOT DISTINCT FROM t.total AS same,
         rank() OVER (PARTITION BY t.id ORDER BY l.yr DESC, l.recibido DESC) = 1 AS newest
  FROM t JOIN padron l USING (provincia, municipio, sexo)),
per_row AS (
  SELECT id, max(yr) FILTER (same) AS origin_yr, max(yr) AS newest_yr, bool_or(same AND newest) AS is_current FROM found GROUP BY id)
SELECT provincia, municipio, sexo, total, load_date, origin_yr, newest_yr,
       CASE WHEN newest_yr IS NULL THEN 'unknown' WHEN origin_yr IS NULL THEN 'untraced'
            WHEN is_current THEN 'current' ELSE 'superseded' END AS status
FROM t LEFT JOIN per_row USING (id)
"""
