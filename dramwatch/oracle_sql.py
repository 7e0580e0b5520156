"""Shared DuckDB SQL fragments for the reference queries kept beside each job.

The reference queries restate a job's result in plain SQL over the raw
tables (registered as views under their table names) so the test suite can
compare the Spark plan with an independent formulation.  These fragments are
the cleaning rules every such query starts from.
"""

TAB = "chr(9)"
TRIM = f"' ' || {TAB}"
UTC_DATE = "CAST(timezone('UTC', {col}) AS DATE)"
CLOCK_OK = "{col} >= TIMESTAMPTZ '2010-01-01 00:00:00+00'"

# Corrected-error rows kept by ingestion.
CLEAN_CE = f"""
ce AS (
  SELECT s.server_id, upper(trim(c.serial_number, {TRIM})) AS serial_number,
         c.dimm_slot, c.rank_id, c.bank_id, c.row_addr, c.col_addr, c.device_id,
         c.error_count, c.collect_time, min(c.ingested_at) AS ingested_at,
         {UTC_DATE.format(col='c.collect_time')} AS event_date
  FROM ce_addresses c
  JOIN servers s ON s.serial_number = upper(trim(c.serial_number, {TRIM}))
  WHERE {CLOCK_OK.format(col='c.collect_time')} AND c.error_count >= 1
  GROUP BY ALL
)"""

# Machine-check records kept by ingestion, one per record_id.
CLEAN_MCE = f"""
mce_good AS (
  SELECT m.*, s.server_id AS sid, upper(trim(m.serial_number, {TRIM})) AS serial_clean
  FROM mce_records m
  JOIN servers s ON s.serial_number = upper(trim(m.serial_number, {TRIM}))
  WHERE {CLOCK_OK.format(col='m.collect_time')}
    AND regexp_matches(m.status_raw, '^0[xX][0-9a-fA-F]{{16}}$')
),
mce AS (
  SELECT g.record_id, g.sid AS server_id, g.serial_clean AS serial_number, g.collect_time,
         g.error_code, e.unit, e.severity, g.mca_bank, lower(g.status_raw) AS status_hex,
         g.socket_id, g.core_id, g.transaction_type, g.ingested_at,
         {UTC_DATE.format(col='g.collect_time')} AS event_date,
         (('0x' || substr(g.status_raw, 3, 2))::INTEGER & 32) <> 0 AS uncorrected
  FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at) AS rn
        FROM mce_good) g
  LEFT JOIN error_codes e ON e.code = g.error_code
  WHERE g.rn = 1
)"""

# The same without the check of the status register.
LOGGED_MCE = CLEAN_MCE.replace(
    """
    AND regexp_matches(m.status_raw, '^0[xX][0-9a-fA-F]{16}$')""", "").replace(
    """,
         (('0x' || substr(g.status_raw, 3, 2))::INTEGER & 32) <> 0 AS uncorrected""", "")

# Memory failure events from repair tickets.
FAILURES = f"""
failures AS (
  SELECT server_id, failure_time, min(reported_at) AS first_reported_at,
         count(*) AS n_tickets, min(failure_type) AS failure_type, min(dimm_slot) AS dimm_slot
  FROM repair_tickets
  WHERE lower(trim(category, {TRIM})) = 'memory' AND status <> 'cancelled'
  GROUP BY server_id, failure_time
)"""

# Kernel memory events, one per distinct (host, time, message) line.
KERNEL_EVENTS = f"""
kl AS (
  SELECT min(line_id) AS line_id, lower(trim(hostname, {TRIM})) AS host, logged_at,
         split_part(min(message), chr(10), 1) AS line
  FROM kernel_lines GROUP BY lower(trim(hostname, {TRIM})), logged_at, message
),
kc AS (
  SELECT *, CASE
      WHEN starts_with(line, 'EDAC MC') AND contains(line, ' CE ') THEN 'edac_ce'
      WHEN starts_with(line, 'EDAC MC') AND contains(line, ' UE ') THEN 'edac_ue'
      WHEN starts_with(line, 'Memory failure:') THEN 'memory_failure'
      WHEN contains(line, 'Machine check events logged') THEN 'mce_logged'
      WHEN starts_with(line, 'Kernel panic') AND contains(lower(line), 'machine check') THEN 'mce_panic'
    END AS event_class
  FROM kl
),
kernel AS (
  SELECT k.line_id, s.server_id, k.logged_at, k.event_class,
    CASE WHEN k.event_class IN ('edac_ce', 'edac_ue') THEN TRY_CAST(nullif(regexp_extract(k.line, '^EDAC MC[0-9]+: ([0-9]+)', 1), '') AS INTEGER) END AS error_count,
    CASE WHEN k.event_class IN ('edac_ce', 'edac_ue') THEN TRY_CAST(nullif(regexp_extract(k.line, 'channel:([0-9]+)', 1), '') AS INTEGER) END AS channel,
    CASE WHEN k.event_class IN ('edac_ce', 'edac_ue') THEN TRY_CAST(nullif(regexp_extract(k.line, 'slot:([0-9]+)', 1), '') AS INTEGER) END AS slot,
    CASE WHEN k.event_class IN ('edac_ce', 'edac_ue') THEN TRY_CAST(nullif(regexp_extract(k.line, 'rank:([0-9]+)', 1), '') AS INTEGER) END AS rank_id,
    CASE WHEN k.event_class IN ('edac_ce', 'edac_ue') THEN TRY_CAST(('0x' || nullif(regexp_extract(k.line, 'row:0x([0-9a-fA-F]+)', 1), '')) AS INTEGER) END AS row_addr,
    CASE WHEN k.event_class IN ('edac_ce', 'edac_ue') THEN TRY_CAST(('0x' || nullif(regexp_extract(k.line, 'col:0x([0-9a-fA-F]+)', 1), '')) AS INTEGER) END AS col_addr,
    CASE WHEN k.event_class = 'memory_failure' THEN regexp_extract(k.line, '.*: (.*)$', 1) END AS recovery
  FROM kc k JOIN servers s ON s.hostname = k.host
  WHERE k.event_class IS NOT NULL
)"""

# BMC event-log rows that parse, one per record_id.
SEL_EVENTS = """
sel1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at) AS rn
                 FROM sel_records) WHERE rn = 1
),
selj AS (
  SELECT *, TRY_CAST(body AS JSON) AS j FROM sel1
  WHERE body IS NOT NULL AND trim(body) <> ''
),
selt AS (
  SELECT *, json_type(j, '$.ts') AS tt, j->>'$.ts' AS ts_text FROM selj
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
selp AS (
  SELECT *, CASE
      WHEN tt = 'VARCHAR' AND regexp_matches(ts_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
        THEN TRY_CAST(try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AT TIME ZONE 'UTC'
      WHEN tt = 'VARCHAR' AND regexp_matches(ts_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
        THEN TRY_CAST(try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC'
      WHEN tt IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER')
        THEN make_timestamptz(CAST(round(CAST(ts_text AS DOUBLE) * 1000000) AS BIGINT))
    END AS event_time
  FROM selt
),
sel AS (
  SELECT p.record_id, p.server_id, p.event_time, p.received_at, p.j->>'$.type' AS sel_type,
    p.j->>'$.sensor' AS sensor, p.j->>'$.event' AS event, lower(p.j->>'$.severity') AS severity,
    TRY_CAST(p.j->'$.asserted' AS BOOLEAN) AS asserted,
    CAST(timezone('UTC', p.event_time) AS DATE) AS event_date
  FROM selp p WHERE p.event_time IS NOT NULL AND p.server_id IN (SELECT server_id FROM servers)
)"""

# Sensor readings without copies, failed reads voided.
SENSORS = """
sensors AS (
  SELECT server_id, sensor, read_at,
    CASE WHEN max(value) IS NULL OR isnan(max(value)) OR max(value) IN (-999.0, 255.0) THEN NULL
         ELSE max(value) END AS value
  FROM sensor_readings GROUP BY server_id, sensor, read_at
)"""
