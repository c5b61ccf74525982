"""DuckDB SQL equivalents of the log and trace reports."""

_LOGS_CTE = r"""
WITH logs AS (SELECT * FROM profiler_files WHERE ends_with(file_name, '_stdout.log')),
lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n')[:-2] AS parts FROM logs)
),
settings AS (
    SELECT file_id,
           try_cast(arg_min(line[14:], line_no) FILTER (starts_with(line, '  world_size=')) AS INT) AS world_size,
           nullif(arg_min(line[9:], line_no) FILTER (starts_with(line, '  model=')), '') AS model,
           try_cast(arg_min(line[14:], line_no) FILTER (starts_with(line, '  batch_size=')) AS INT) AS batch_size,
           try_cast(arg_min(line[15:], line_no) FILTER (starts_with(line, '  num_workers=')) AS INT) AS num_workers
    FROM lines GROUP BY file_id
),
devices AS (
    SELECT file_id, regexp_extract(line, '\d+')::INT AS rank_no,
           arg_min(regexp_extract(line, '\((.*)\)', 1), line_no) AS device_name
    FROM lines WHERE regexp_matches(line, '^  rank \d+: local_rank=.*\(.*\)') GROUP BY ALL
),
summaries AS (
    SELECT file_id, part.rank_no::INT AS rank_no, part.steps::INT AS profiled_steps,
           part.images::BIGINT AS profiled_images, part.seconds::DOUBLE AS step_seconds,
           nullif(part.loss, 'nan')::DOUBLE AS loss
    FROM (
        SELECT *, regexp_extract(
            line,
            '^  rank (\d+): profiled_steps=(\d+), profiled_images=(\d+), '
                || 'avg_profiled_step_time=(\d+\.?\d*)s, loss=(-?\d+\.?\d*|nan)$',
            ['rank_no', 'steps', 'images', 'seconds', 'loss']
        ) AS part
        FROM lines
    )
    WHERE part.rank_no <> '' QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id, part.rank_no)
),
rates AS (
    SELECT file_id, sweep_id, job_id, written_at, world_size, model, batch_size, num_workers,
           count(rank_no)::INT AS n_ranks, coalesce(sum(profiled_images), 0)::BIGINT AS total_images,
           max(profiled_steps * step_seconds) AS window_seconds, coalesce(n_ranks = world_size, false) AS is_complete,
           if(is_complete AND window_seconds > 0, total_images / window_seconds, NULL) AS images_per_second
    FROM logs LEFT JOIN settings USING (file_id) LEFT JOIN summaries USING (file_id)
    GROUP BY file_id, sweep_id, job_id, written_at, world_size, model, batch_size, num_workers
),
jobs AS (
    SELECT * FROM rates WHERE images_per_second IS NOT NULL QUALIFY file_id = max(file_id) OVER (PARTITION BY job_id)
)"""

RANK_SUMMARIES = f"""
{_LOGS_CTE}
SELECT file_id, rank_no, job_id, world_size, model, batch_size, num_workers, device_name,
       profiled_steps, profiled_images, step_seconds, loss
FROM summaries JOIN rates USING (file_id) LEFT JOIN devices USING (file_id, rank_no)
"""

LOG_THROUGHPUT = f"""
{_LOGS_CTE}
SELECT file_id, job_id, n_ranks, total_images, window_seconds, is_complete, images_per_second FROM rates
"""

TUNING_PROGRESS = f"""
{_LOGS_CTE}
SELECT sweep_id, job_id, (row_number() OVER ladder)::INT AS rung, images_per_second,
       images_per_second / nullif(lag(images_per_second) OVER ladder, 0) AS vs_previous,
       images_per_second / nullif(first(images_per_second) OVER ladder, 0) AS vs_first
FROM jobs WINDOW ladder AS (PARTITION BY sweep_id ORDER BY written_at, job_id)
"""

BEST_OF_SWEEP = f"""
{_LOGS_CTE}
SELECT sweep_id, count(*) OVER (PARTITION BY sweep_id) AS n_jobs, job_id, images_per_second, model, batch_size,
       num_workers, batch_size::BIGINT * world_size AS global_batch_size
FROM jobs QUALIFY row_number() OVER (PARTITION BY sweep_id ORDER BY round(images_per_second, 6) DESC, job_id) = 1
"""

DEVICE_COMPARISON = f"""
{_LOGS_CTE},
means AS (
    SELECT model, batch_size, num_workers, world_size, device_name, count(*) AS n_jobs,
           avg(images_per_second) AS mean_images_per_second
    FROM jobs JOIN devices USING (file_id) WHERE rank_no = 0 GROUP BY ALL
)
SELECT *, mean_images_per_second / nullif(min(mean_images_per_second) OVER equal_settings, 0) AS vs_slowest,
       coalesce(vs_slowest > 3, false) AS worth_triple_price
FROM means WHERE COLUMNS(*) IS NOT NULL
WINDOW equal_settings AS (PARTITION BY model, batch_size, num_workers, world_size)
"""

_TRACES_CTE = r"""
WITH traces AS (
    SELECT *, regexp_extract(file_name, '_rank(\d+)\.json$', 1)::INT AS rank_no
    FROM profiler_files WHERE regexp_matches(file_name, '_rank\d+\.json$') AND json_valid(content)
),
entries AS (
    SELECT file_id, job_id, rank_no, unnest(listed) AS entry, (generate_subscripts(listed, 1) - 1)::INT AS event_no
    FROM (SELECT *, json_extract(content, '$.traceEvents[*]') AS listed FROM traces)
),
events AS (
    SELECT file_id, event_no, job_id, rank_no, entry ->> 'cat' AS category, entry ->> 'name' AS event_name,
           try_cast(regexp_extract(entry -> 'tid', '^-?\d+(\.0)?$') AS BIGINT) AS thread_no,
           try_cast(regexp_extract(entry -> 'ts', '^-?\d+(\.0)?$') AS BIGINT) AS start_us,
           try_cast(regexp_extract(entry -> 'dur', '^-?\d+(\.0)?$') AS BIGINT) AS duration_us
    FROM entries WHERE (entry ->> 'ph') = 'X'
),
timed AS (SELECT *, start_us + duration_us AS end_us FROM events WHERE event_name IS NOT NULL AND end_us IS NOT NULL),
spans AS (SELECT * FROM timed WHERE category = 'user_annotation')"""

TIMED_EVENTS = f"{_TRACES_CTE} SELECT * FROM events"

SPAN_SHARES = f"""
{_TRACES_CTE}
SELECT *,
       total_us / nullif(max(total_us) FILTER (span_name = 'train_step') OVER (PARTITION BY file_id), 0) AS step_share
FROM (SELECT file_id, event_name AS span_name, rank_no, count(*) AS n_spans, sum(duration_us)::BIGINT AS total_us
      FROM spans GROUP BY ALL)
"""

GPU_OVERLAP = f"""
{_TRACES_CTE},
changes AS (
    SELECT file_id, starts_with(event_name, 'comm_') AS is_comm, unnest([start_us, end_us]) AS moment,
           unnest([1, -1]) AS change
    FROM timed WHERE category = 'kernel' AND duration_us > 0
),
pieces AS (
    SELECT file_id, coalesce(lead(moment) OVER in_order - moment, 0) AS length,
           sum(if(is_comm, 0, change)) OVER in_order > 0 AS computes,
           sum(if(is_comm, change, 0)) OVER in_order > 0 AS communicates
    FROM changes WINDOW in_order AS (PARTITION BY file_id ORDER BY moment)
)
SELECT file_id, sum(length)::BIGINT AS window_us, sum(if(computes, length, 0))::BIGINT AS compute_us,
       sum(if(communicates, length, 0))::BIGINT AS comm_us,
       sum(if(computes AND communicates, length, 0))::BIGINT AS overlap_us, compute_us / window_us AS compute_share,
       sum(if(computes OR communicates, length, 0)) / window_us AS busy_share,
       overlap_us / nullif(comm_us, 0) AS hidden_share
FROM pieces GROUP BY file_id
"""

STAGE_BALANCE = f"""
{_TRACES_CTE},
totals AS (
    SELECT job_id,
           sum(if(rank_no % 2 = 0 AND event_name = 'stage0_forward', duration_us, 0))
               / nullif(count(*) FILTER (rank_no % 2 = 0 AND event_name = 'train_step'), 0) AS stage0_us,
           sum(if(rank_no % 2 = 1 AND event_name IN ('stage1_forward', 'loss_calculation'), duration_us, 0))
               / nullif(count(*) FILTER (rank_no % 2 = 1 AND event_name = 'train_step'), 0) AS stage1_us,
           nullif(sum(duration_us) FILTER (event_name = 'train_step'), 0) AS steps,
           sum(if(regexp_matches(event_name, '^(send|recv)_'), duration_us, 0)) AS transfer,
           sum(if(event_name = 'gather_embeddings', duration_us, 0)) AS gather,
           sum(if(starts_with(event_name, 'grad_sync'), duration_us, 0)) AS sync
    FROM spans WHERE file_id IN (SELECT max(file_id) FROM traces GROUP BY job_id, rank_no)
    GROUP BY job_id HAVING bool_or(event_name IN ('stage0_forward', 'stage1_forward'))
)
SELECT job_id, stage0_us, stage1_us, stage1_us / nullif(stage0_us, 0) AS imbalance, transfer / steps AS transfer_share,
       gather / steps AS gather_share, sync / steps AS sync_share
FROM totals
"""

MEMORY_BY_PHASE = f"""
{_TRACES_CTE},
allocations AS (
    SELECT file_id, event_no AS allocation_no, try_cast(entry ->> 'ts' AS DOUBLE) AS moment,
           try_cast(entry ->> '$.args.Bytes' AS BIGINT) AS size,
           try_cast(entry ->> '$.args."Total Allocated"' AS BIGINT) AS held
    FROM entries WHERE (entry ->> 'name') = '[memory]'
),
placed AS (
    SELECT allocations.*, coalesce(event_name, 'outside') AS phase
    FROM allocations LEFT JOIN spans ON spans.file_id = allocations.file_id AND start_us <= moment AND moment < end_us
    WHERE moment IS NOT NULL AND size IS NOT NULL AND held IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY allocations.file_id, allocation_no ORDER BY duration_us, start_us DESC, event_name
    ) = 1
)
SELECT file_id, phase, count(*) AS n_events, sum(greatest(size, 0))::BIGINT AS allocated_bytes,
       sum(greatest(-size, 0))::BIGINT AS freed_bytes, max(held) AS peak_bytes
FROM placed GROUP BY file_id, phase
"""
