"""Independent SQL statements of the package's results, for checking the DataFrame jobs.

Each job module keeps, beside its code, a SQL text that states what the job returns over the input
tables (registered as views under their table names). The tests run these statements on DuckDB and
compare them with the Spark results. This module holds the shared pieces: the code normalisation, label
mappings and the common table expressions for case rows, decoded rows and dashboard rows.
"""

from __future__ import annotations

from casework.functions import labels as L


def code_sql(x: str) -> str:
    """SQL for the normalised integer code of text expression x."""
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS INTEGER) END)"


def label_sql(x: str, mapping: dict[int, str]) -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {code_sql(x)} {whens} END)"


def dmy_sql(x: str) -> str:
    t = f"trim({x})"
    canon = f"(substr({t},1,3) || upper(substr({t},4,1)) || lower(substr({t},5,2)) || substr({t},7))"
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN CAST(try_strptime({canon}, '%d-%b-%Y') AS DATE) END)"


def offense_category_sql(x: str) -> str:
    whens = " ".join(
        f"WHEN {code_sql(x)} IN ({', '.join(str(c) for c in codes)}) THEN '{name}'" for name, codes in L.OFFENSE_CATEGORY
    )
    return f"(CASE {whens} ELSE '{L.OTHER_CATEGORY}' END)"


def blank_sql(x: str) -> str:
    return f"({x} IS NULL OR trim({x}) = '')"


CASE_ROWS_CTE = """
case_rows AS (
  SELECT * FROM case_records WHERE usscidn IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY usscidn, fiscal_year
                             ORDER BY delivered_at DESC, source_file DESC, line_no DESC) = 1
)"""

CODEBOOK_CTE = f"""
book AS (
  SELECT upper(trim(codebook)) AS codebook, {code_sql('code')} AS code, min(trim(description)) AS description
  FROM codebook_entries WHERE {code_sql('code')} IS NOT NULL GROUP BY 1, 2
)"""

OFFICES_CTE = """
office_src AS (
  SELECT CAST(state_district_number AS INTEGER) AS number, trim(office_code) AS office, office_name, state,
         CASE WHEN trim(state_district) = '' THEN NULL ELSE trim(state_district) END AS part
  FROM office_codes WHERE state_district_number IS NOT NULL AND office_code IS NOT NULL
),
offices AS (
  SELECT number, office, state AS state_name,
         CASE WHEN part IS NULL THEN state ELSE state || ' ' || part END AS state_district,
         office_name AS po_office
  FROM office_src
  QUALIFY row_number() OVER (PARTITION BY number, office ORDER BY office_name NULLS FIRST, state NULLS FIRST, part NULLS FIRST) = 1
)"""

DECODED_CTE = f"""
decoded AS (
  SELECT c.*,
         o.state_name, o.state_district, o.po_office,
         og.description AS offguide_description,
         ne.description AS neweduc_description,
         {label_sql('c.newrace', L.NEWRACE)} AS newrace_description,
         {label_sql('c.monsex', L.MONSEX)} AS monsex_description,
         {label_sql('c.sentimp', L.SENTENCE_TYPE)} AS sentence_type_description,
         {offense_category_sql('c.offguide')} AS offense_category,
         CASE WHEN {code_sql('c.suprdum')} IS NULL THEN NULL WHEN {code_sql('c.suprdum')} = 1 THEN 1 ELSE 0 END
           AS supervised_release_flag,
         CASE WHEN coalesce({code_sql('c.senttot0')} = 0, false) OR coalesce({code_sql('c.sentimp')} IN (3, 4), false)
           THEN 1 ELSE 0 END AS probation_sentence_flag
  FROM case_rows c
  LEFT JOIN offices o ON {code_sql('c.district')} = o.number AND trim(c.pooffice) = o.office
  LEFT JOIN book og ON og.codebook = 'OFFGUIDE' AND og.code = {code_sql('c.offguide')}
  LEFT JOIN book ne ON ne.codebook = 'NEWEDUC' AND ne.code = {code_sql('c.neweduc')}
)"""

CUBE_CTE = f"""
cube AS (
  SELECT {code_sql('age')} AS age, state_name, state_district, po_office, fiscal_year, offguide_description,
         neweduc_description, newrace_description, monsex_description, sentence_type_description, offense_category,
         CAST(sum(supervised_release_flag) AS BIGINT) AS supervised_release_flag,
         CAST(sum(probation_sentence_flag) AS BIGINT) AS probation_sentence_flag,
         CAST(count(*) AS BIGINT) AS total_count
  FROM decoded
  GROUP BY ALL
)"""

DASH_CTE = f"""
dash AS (
  SELECT age,
         CASE WHEN {blank_sql('state_name')} THEN '{L.UNKNOWN}' ELSE state_name END AS state_name,
         CASE WHEN {blank_sql('state_district')} THEN '{L.UNKNOWN}' ELSE state_district END AS state_district,
         CASE WHEN {blank_sql('po_office')} THEN '{L.UNKNOWN}' ELSE po_office END AS po_office,
         fiscal_year, offguide_description, neweduc_description, newrace_description, monsex_description,
         sentence_type_description, offense_category,
         CAST(coalesce(supervised_release_flag, 0) AS BIGINT) AS supervised_release_flag,
         CAST(coalesce(probation_sentence_flag, 0) AS BIGINT) AS probation_sentence_flag,
         total_count AS total_sentenced
  FROM cube
)"""

# Common table expressions from the raw tables up to the dashboard rows (`dash`).
DASHBOARD_WITH = "WITH " + ",".join([CASE_ROWS_CTE, CODEBOOK_CTE, OFFICES_CTE, DECODED_CTE, CUBE_CTE, DASH_CTE])

SUMS_SQL = """CAST(coalesce(sum(probation_sentence_flag), 0) AS BIGINT) AS probation_sentence_flag,
       CAST(coalesce(sum(supervised_release_flag), 0) AS BIGINT) AS supervised_release_flag,
       CAST(coalesce(sum(total_sentenced), 0) AS BIGINT) AS total_sentenced"""

RATES_SQL = """CASE WHEN total_sentenced = 0 THEN NULL ELSE probation_sentence_flag / total_sentenced END AS probation_rate,
       CASE WHEN total_sentenced = 0 THEN NULL ELSE supervised_release_flag / total_sentenced END AS supervised_release_rate"""


def outcome_sql(outcome: str) -> str:
    if outcome == "supervised_release_rate":
        return "CASE WHEN total_sentenced = 0 THEN NULL ELSE supervised_release_flag / total_sentenced END"
    if outcome == "probation_rate":
        return "CASE WHEN total_sentenced = 0 THEN NULL ELSE probation_sentence_flag / total_sentenced END"
    return f"CAST({outcome} AS DOUBLE)"
