"""Jobs paired with the SQL that states their expected result."""

from functools import partial

from fleetcost.operators import capacity as CA
from fleetcost.operators import contract as CT
from fleetcost.operators import cost as C
from fleetcost.operators import forecast as FC
from fleetcost.operators import hourly as H
from fleetcost.operators import losses as LO
from fleetcost.operators import model as MD
from fleetcost.operators import patterns as PT
from fleetcost.operators import procurement as PR
from fleetcost.operators import profile as P
from fleetcost.operators import quality as Q
from fleetcost.operators import savings as SV
from fleetcost.operators import usage as U
from fleetcost.plans import capacity as capacity_jobs
from fleetcost.plans import cost as cost_jobs
from fleetcost.plans import forecast as forecast_jobs
from fleetcost.plans import procurement as procurement_jobs
from fleetcost.plans import profile as profile_jobs
from fleetcost.plans import publish as publish_jobs
from fleetcost.plans import quality as quality_jobs
from fleetcost.plans import streams as stream_jobs
from fleetcost.plans import waste as waste_jobs
from fleetcost.streaming import ticks as S

CASES = {
    "table_sizes": (profile_jobs.table_sizes, P.TABLE_SIZES_SQL),
    "observation_window": (profile_jobs.observation_window, P.OBSERVATION_WINDOW_SQL),
    "end_time_null_rates": (profile_jobs.end_time_null_rates, P.END_TIME_NULL_RATES_SQL),
    "duration_anomalies": (profile_jobs.duration_anomalies, P.DURATION_ANOMALIES_SQL),
    "gpu_request_distribution": (profile_jobs.gpu_request_distribution, P.GPU_REQUEST_DISTRIBUTION_SQL),
    "gpu_request_range": (profile_jobs.gpu_request_range, P.GPU_REQUEST_RANGE_SQL),
    "role_distribution": (profile_jobs.role_distribution, P.ROLE_DISTRIBUTION_SQL),
    "tag_fill_rates": (profile_jobs.tag_fill_rates, P.TAG_FILL_RATES_SQL),
    "workload_tag_distribution": (profile_jobs.workload_tag_distribution, P.WORKLOAD_TAG_DISTRIBUTION_SQL),
    "cluster_composition": (profile_jobs.cluster_composition, P.CLUSTER_COMPOSITION_SQL),
    "utilization_distribution": (profile_jobs.utilization_distribution, P.UTILIZATION_DISTRIBUTION_SQL),
    "sensor_coverage": (profile_jobs.sensor_coverage, P.SENSOR_COVERAGE_SQL),
    "join_fanout_check": (profile_jobs.join_fanout_check, P.JOIN_FANOUT_CHECK_SQL),
    "instance_key_quality": (profile_jobs.instance_key_quality, P.INSTANCE_KEY_QUALITY_SQL),
    "usage_base": (waste_jobs.usage_base, U.USAGE_BASE_SQL),
    "gpu_waste_summary": (waste_jobs.gpu_waste_summary, U.GPU_WASTE_SUMMARY_SQL),
    "waste_extend_censored": (waste_jobs.waste_extend_censored, U.WASTE_EXTEND_CENSORED_SQL),
    "waste_by_role": (waste_jobs.waste_by_role, U.WASTE_BY_ROLE_SQL),
    "waste_by_gpu_type": (waste_jobs.waste_by_gpu_type, U.WASTE_BY_GPU_TYPE_SQL),
    "waste_by_status": (waste_jobs.waste_by_status, U.WASTE_BY_STATUS_SQL),
    "waste_by_workload_class": (waste_jobs.waste_by_workload_class, U.WASTE_BY_WORKLOAD_CLASS_SQL),
    "overuse_rate": (waste_jobs.overuse_rate, U.OVERUSE_RATE_SQL),
    "waste_by_user_top": (waste_jobs.waste_by_user_top, U.WASTE_BY_USER_TOP_SQL),
    "task_requested_gpus": (waste_jobs.task_requested_gpus, U.TASK_REQUESTED_GPUS_SQL),
    "classify_workload": (waste_jobs.classify_workload, U.CLASSIFY_WORKLOAD_SQL),
    "hourly_usage": (waste_jobs.hourly_usage, H.HOURLY_USAGE_SQL),
    "price_points": (cost_jobs.price_points, C.PRICE_POINTS_SQL),
    "attach_price": (cost_jobs.attach_price, C.ATTACH_PRICE_SQL),
    "waste_cost": (cost_jobs.waste_cost, C.WASTE_COST_SQL),
    "effective_unit_cost": (cost_jobs.effective_unit_cost, C.EFFECTIVE_UNIT_COST_SQL),
    "job_cost": (cost_jobs.job_cost, C.JOB_COST_SQL),
    "spot_price_hourly": (cost_jobs.spot_price_hourly, C.SPOT_PRICE_HOURLY_SQL),
    "cost_showback_report": (publish_jobs.cost_showback_report, C.COST_SHOWBACK_SQL),
    "dim_machine": (cost_jobs.dim_machine, MD.DIM_MACHINE_SQL),
    "dim_workload": (cost_jobs.dim_workload, MD.DIM_WORKLOAD_SQL),
    "dim_gpu_type": (cost_jobs.dim_gpu_type, MD.DIM_GPU_TYPE_SQL),
    "map_gpu_generation": (cost_jobs.map_gpu_generation, MD.MAP_GPU_GENERATION_SQL),
    "fleet_utilization": (cost_jobs.fleet_utilization, MD.FLEET_UTILIZATION_SQL),
    "waste_rollup": (cost_jobs.waste_rollup, MD.WASTE_ROLLUP_SQL),
    "exclusion_report": (cost_jobs.exclusion_report, MD.EXCLUSION_REPORT_SQL),
    "gate_missing_end_time": (quality_jobs.gate_missing_end_time, Q.GATE_MISSING_END_TIME_SQL),
    "gate_overuse": (quality_jobs.gate_overuse, Q.GATE_OVERUSE_SQL),
    "gate_missing_sensors": (quality_jobs.gate_missing_sensors, Q.GATE_MISSING_SENSORS_SQL),
    "gate_physical_cap": (quality_jobs.gate_physical_cap, Q.GATE_PHYSICAL_CAP_SQL),
    "gate_tag_fill": (quality_jobs.gate_tag_fill, Q.GATE_TAG_FILL_SQL),
    "gate_price_freshness": (quality_jobs.gate_price_freshness, Q.GATE_PRICE_FRESHNESS_SQL),
    "gate_orphan_tasks": (quality_jobs.gate_orphan_tasks, Q.GATE_ORPHAN_TASKS_SQL),
    "quality_gate_run": (partial(publish_jobs.quality_gate_run, raise_on_failure=False), Q.QUALITY_GATE_RUN_SQL),
    "hourly_demand_series": (forecast_jobs.hourly_demand_series, FC.HOURLY_DEMAND_SERIES_SQL),
    "forecast_naive": (forecast_jobs.forecast_naive, FC.FORECAST_NAIVE_SQL),
    "forecast_seasonal_naive": (forecast_jobs.forecast_seasonal_naive, FC.FORECAST_SEASONAL_NAIVE_SQL),
    "forecast_moving_average": (forecast_jobs.forecast_moving_average, FC.FORECAST_MOVING_AVERAGE_SQL),
    "rolling_backtest": (forecast_jobs.rolling_backtest, FC.ROLLING_BACKTEST_SQL),
    "score_wape": (forecast_jobs.score_wape, FC.SCORE_WAPE_SQL),
    "forecast_features": (forecast_jobs.forecast_features, FC.FORECAST_FEATURES_SQL),
    "forecast_quantiles": (forecast_jobs.forecast_quantiles, FC.FORECAST_QUANTILES_SQL),
    "score_pinball": (forecast_jobs.score_pinball, FC.SCORE_PINBALL_SQL),
    "score_coverage": (forecast_jobs.score_coverage, FC.SCORE_COVERAGE_SQL),
    "select_model": (forecast_jobs.select_model, FC.SELECT_MODEL_SQL),
    "demand_forecast_backtest": (publish_jobs.demand_forecast_backtest, FC.DEMAND_FORECAST_BACKTEST_SQL),
    "forecast_drift": (forecast_jobs.forecast_drift, FC.FORECAST_DRIFT_SQL),
    "cost_anomalies": (forecast_jobs.cost_anomalies, FC.COST_ANOMALIES_SQL),
    "onprem_tco": (procurement_jobs.onprem_tco, PR.ONPREM_TCO_SQL),
    "breakeven_utilization": (procurement_jobs.breakeven_utilization, PR.BREAKEVEN_UTILIZATION_SQL),
    "breakeven_months": (procurement_jobs.breakeven_months, PR.BREAKEVEN_MONTHS_SQL),
    "rent_or_own_verdict": (procurement_jobs.rent_or_own_verdict, PR.RENT_OR_OWN_VERDICT_SQL),
    "breakeven_by_workload": (procurement_jobs.breakeven_by_workload, PR.BREAKEVEN_BY_WORKLOAD_SQL),
    "sensitivity_sweep": (procurement_jobs.sensitivity_sweep, PR.SENSITIVITY_SWEEP_SQL),
    "sensor_crosscheck": (cost_jobs.sensor_crosscheck, MD.SENSOR_CROSSCHECK_SQL),
    "hourly_usage_backfill": (publish_jobs.hourly_usage_backfill, publish_jobs.HOURLY_USAGE_BACKFILL_SQL),
    "profile_raw_trace": (publish_jobs.profile_raw_trace, publish_jobs.PROFILE_RAW_TRACE_SQL),
    "stream_ticks_to_bronze": (stream_jobs.stream_ticks_to_bronze, S.STREAM_TICKS_TO_BRONZE_SQL),
    "stream_burn_rate": (stream_jobs.stream_burn_rate, S.STREAM_BURN_RATE_SQL),
    "stream_budget_alerts": (stream_jobs.stream_budget_alerts, S.STREAM_BUDGET_ALERTS_SQL),
    "peak_gpu_allocation": (capacity_jobs.peak_gpu_allocation, CA.PEAK_GPU_ALLOCATION_SQL),
    "idle_machine_hours": (capacity_jobs.idle_machine_hours, CA.IDLE_MACHINE_HOURS_SQL),
    "data_contract_check": (publish_jobs.data_contract_check, CT.DATA_CONTRACT_SQL),
    "gpu_sharing_savings": (capacity_jobs.gpu_sharing_savings, CA.GPU_SHARING_SAVINGS_SQL),
    "queue_delay": (capacity_jobs.queue_delay, CA.QUEUE_DELAY_SQL),
    "gpu_memory_headroom": (capacity_jobs.gpu_memory_headroom, CA.GPU_MEMORY_HEADROOM_SQL),
    "failed_run_cost": (cost_jobs.failed_run_cost, LO.FAILED_RUN_COST_SQL),
    "waste_actions": (cost_jobs.waste_actions, LO.WASTE_ACTIONS_SQL),
    "token_cost": (cost_jobs.token_cost, C.TOKEN_COST_SQL),
    "overuse_flags": (waste_jobs.overuse_flags, U.OVERUSE_FLAGS_SQL),
    "column_profile": (profile_jobs.column_profile, P.COLUMN_PROFILE_SQL),
    "demand_outlook": (publish_jobs.demand_outlook, FC.DEMAND_OUTLOOK_SQL),
    "usage_patterns": (capacity_jobs.usage_patterns, PT.USAGE_PATTERNS_SQL),
    "request_rightsizing": (cost_jobs.request_rightsizing, SV.REQUEST_RIGHTSIZING_SQL),
    "spot_interruption_breakeven": (cost_jobs.spot_interruption_breakeven, SV.SPOT_INTERRUPTION_BREAKEVEN_SQL),
}
