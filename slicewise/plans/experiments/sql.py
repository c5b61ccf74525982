"""DuckDB SQL equivalents of the reports on trials, curves and tracked runs."""

from slicewise.plans.sql import MODEL_FEATURES

RETRY_SUMMARY = """
WITH attempts AS (
    SELECT *, row_number() OVER (trial ORDER BY reported_at, report_id) AS attempt, count(*) OVER trial AS attempts
    FROM trial_reports WHERE isfinite(score) WINDOW trial AS (PARTITION BY study_id, trial_id)
)
SELECT study_id, count(*) AS attempt_count, count(DISTINCT trial_id) AS trial_count, avg(score) AS attempt_mean,
       avg(score) FILTER (attempt = 1) AS first_mean, avg(score) FILTER (attempt = attempts) AS final_mean,
       coalesce(list(trial_id ORDER BY trial_id) FILTER (attempt = 2), []) AS duplicate_trial_ids
FROM attempts GROUP BY study_id
"""

LEADERBOARD = """
WITH results AS (
    SELECT * FROM trial_reports WHERE isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY study_id, trial_id ORDER BY reported_at, report_id) = 1
)
SELECT study_id, trial_id,
       (row_number() OVER (PARTITION BY study_id ORDER BY reported_at, report_id) - 1)::INT AS completion_idx,
       (row_number() OVER (PARTITION BY study_id ORDER BY score DESC, trial_id))::INT AS score_rank,
       score, best_iteration, params.*
FROM results
"""

BEST_ITERATIONS = """
SELECT study_id, trial_id, fold_id, len(valid_auc)::INT AS n_steps, list_max(valid_auc) AS best_auc,
       (list_position(valid_auc, best_auc) - 1)::INT AS best_iteration, valid_auc[-1] AS last_auc
FROM fold_curves WHERE len(valid_auc) > 0 AND len([auc FOR auc IN valid_auc IF isfinite(auc)]) = len(valid_auc)
QUALIFY curve_id = max(curve_id) OVER (PARTITION BY study_id, trial_id, fold_id)
"""

CROSS_VALIDATION_SUMMARY = f"""
SELECT study_id, trial_id, count(*)::INT AS n_folds, avg(best_auc) AS score,
       round_even(avg(best_iteration), 0)::INT AS best_iteration
FROM ({BEST_ITERATIONS}) GROUP BY study_id, trial_id
"""

LATEST_MODELS = """
SELECT experiment_id, run_id, coalesce(nullif(model_uri, ''), 'runs:/' || run_id || '/model') AS model_uri
FROM (SELECT DISTINCT experiment_id FROM tracked_runs) LEFT JOIN (
    SELECT * FROM tracked_runs
    WHERE run_status = 'FINISHED' AND run_step IN ('train', 'retrain')
        AND (model_uri <> '' OR list_contains(artifacts, 'model'))
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id DESC) = 1
) USING (experiment_id)
"""

RETRAIN_DECISIONS = """
WITH runs AS (SELECT * REPLACE (if(isfinite(rmse), rmse, NULL) AS rmse) FROM tracked_runs)
SELECT run.run_id, run.rmse AS cur_rmse, origin.rmse AS baseline_rmse,
       if(baseline_rmse > 0, (cur_rmse - baseline_rmse) / baseline_rmse, NULL) AS rmse_increase,
       CASE WHEN cur_rmse IS NULL THEN 'no_current_metric' WHEN rmse_increase IS NULL THEN 'no_baseline'
            WHEN rmse_increase > 0.1 + 1e-9 THEN 'degraded' ELSE 'stable' END AS reason,
       reason = 'degraded' AS retrain_needed
FROM runs AS run LEFT JOIN runs AS origin ON origin.run_id = run.source_run_id
WHERE run.run_status = 'FINISHED' AND run.run_step = 'monitor'
"""

PROMOTION_DECISIONS = """
WITH candidates AS (
    SELECT *, coalesce(isfinite(rmse) AND isfinite(champion_rmse) AND eval_batch IS NOT NULL, false) AS evaluated,
           evaluated AND rmse < 0.99 * champion_rmse - 1e-9 AS wins
    FROM tracked_runs WHERE run_status = 'FINISHED' AND run_step = 'retrain'
)
SELECT run_id, experiment_id, wins,
       lag(wins, 1, false) OVER history AND lag(eval_batch) OVER history IS DISTINCT FROM eval_batch AS won_before,
       CASE WHEN coalesce(hard_failure, true) THEN 'integrity' WHEN NOT evaluated THEN 'not_evaluated'
            WHEN NOT wins THEN 'no_gain' WHEN NOT won_before THEN 'not_persistent' ELSE 'approved' END AS reason,
       reason = 'approved' AS promote
FROM candidates WINDOW history AS (PARTITION BY experiment_id ORDER BY start_time, run_id)
"""

PROMOTED_ALIASES = """
WITH earlier AS (
    SELECT model_name, alias_name, max(model_version) AS old_version
    FROM (SELECT model_name, model_version, unnest(aliases) AS alias_name FROM tracked_runs)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT model_name, if(alias_name = 'candidate', 'production', 'previous_production') AS alias_name,
           old_version AS new_version
    FROM earlier WHERE alias_name IN ('production', 'candidate') QUALIFY count(*) OVER (PARTITION BY model_name) = 2
)
SELECT model_name, alias_name, coalesce(new_version, old_version) AS model_version, old_version,
       count(new_version) OVER (PARTITION BY model_name) > 0 AS flipped
FROM earlier FULL JOIN moves USING (model_name, alias_name)
"""

SPEC_ALIGNMENT = f"""
WITH specs AS (
    SELECT run_id, json_extract(if(json_valid(feature_spec), feature_spec, NULL), '$.feature_cols[*]') AS listed
    FROM tracked_runs WHERE run_step IN ('train', 'retrain')
),
usable AS (
    SELECT run_id, if(list_bool_and([json_type(entry) = 'VARCHAR' FOR entry IN listed]),
                      [entry ->> '$' FOR entry IN listed], NULL) AS names
    FROM specs
),
checked AS (
    SELECT run_id, len(names)::INT AS n_features,
           [name FOR name IN names IF NOT list_contains({MODEL_FEATURES}, name)] AS missing_features
    FROM usable
)
SELECT run_id,
       CASE WHEN n_features IS NULL THEN 'no_spec' WHEN len(missing_features) > 0 THEN 'missing_features'
            ELSE 'aligned' END AS alignment,
       n_features, missing_features
FROM checked
"""

PARAMETER_TYPES = r"""
WITH entries AS (
    SELECT entry.param_name, trim(entry.param_text, ' ') AS text FROM (SELECT unnest(params) AS entry FROM tracked_runs)
)
SELECT param_name, count(*) AS n_entries,
       count(*) FILTER (regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) / count(*) AS number_frac,
       count(*) FILTER (regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                        AND try_cast(text[:10] AS DATE) IS NOT NULL) / count(*) AS datetime_frac,
       CASE WHEN datetime_frac > 0.8 THEN 'datetime' WHEN number_frac > 0.8 THEN 'number' ELSE 'text' END
           AS inferred_type
FROM entries WHERE param_name IS NOT NULL GROUP BY param_name
"""
