"""Registry of all jobs, indexed by subject and by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyboard import housekeeping
from tallyboard.plans.access import accounts, exposure, guessing, tampering, views
from tallyboard.plans.dashboard import (
    documents,
    figures,
    history,
    questions,
    replay,
    upkeep,
)
from tallyboard.plans.loading import (
    agents,
    archiving,
    batches,
    corrections,
    importing,
    inserting,
    linking,
    masking,
    migrating,
    nightly,
    products,
    rebuild,
    registering,
    repairing,
    restoring,
    sales,
    starter,
    targets,
)
from tallyboard.plans.models import (
    forecast,
    hostile_logins,
    outlook,
    recommendations,
    segments,
    unusual_sales,
)
from tallyboard.plans.pricing import discounts, effects, outliers
from tallyboard.plans.products import affinity, mix, ranking
from tallyboard.plans.quality import archived, backups, entries, incoming, stored
from tallyboard.plans.targets import attainment, planning, progress
from tallyboard.plans.trends import company, growth
from tallyboard.streaming import dashboard, logins, sessions, tills

Job = Callable[..., DataFrame]

SUBJECTS: dict[str, tuple[Job, ...]] = {
    "Dashboard": (
        figures.sales_dashboard,
        figures.current_dashboard,
        figures.closing_dashboard,
        figures.target_status,
        documents.dashboard_tiles,
        documents.render_statements,
        documents.render_status_notices,
        history.sales_details,
        history.page_of_sales,
        history.latest_sale_per_agent,
        questions.agent_page_queries,
        questions.busiest_agent_page,
        questions.answer_dashboard_requests,
        replay.figures_as_viewed,
        questions.run_statement_batch,
        upkeep.refresh_dashboard,
        upkeep.outdated_figures,
        upkeep.publish_priced_sales,
        upkeep.reconcile_dashboard,
    ),
    "Loading": (
        importing.import_from_database,
        migrating.migrate_mapped_database,
        rebuild.rebuild_sales_database,
        registering.register_sales_database,
        registering.bucket_sales_database,
        agents.derive_user_names,
        agents.load_agents,
        agents.onboard_agents,
        linking.link_roster_to_agents,
        linking.link_branch_roster,
        products.load_products,
        products.upsert_products,
        products.product_price_history,
        targets.load_targets,
        targets.merge_targets,
        sales.conform_sales_feed,
        sales.load_sales,
        batches.commit_sales_batches,
        corrections.apply_sale_corrections,
        starter.synthesize_sales,
        inserting.insert_select,
        nightly.apply_all_feeds,
        archiving.archive_closed_periods,
        archiving.load_across_archive,
        archiving.restore_archived,
        masking.export_masked_copy,
        housekeeping.tidy_warehouse,
    ),
    "Data quality": (
        incoming.check_not_null,
        incoming.check_primary_key,
        incoming.check_unique,
        incoming.check_foreign_key,
        incoming.check_target_dates,
        incoming.check_bounds,
        archived.check_against_archive,
        stored.verify_stored_tables,
        repairing.repair_stored_tables,
        backups.export_backup,
        backups.compare_with_backup,
        restoring.restore_from_backup,
        entries.double_entries,
        entries.match_returns,
        entries.audit_sample,
    ),
    "Targets": (
        planning.plan_targets,
        planning.roll_targets_forward,
        planning.allocate_company_target,
        progress.target_pacing,
        progress.target_reached_at,
        attainment.attainment_leaderboard,
        attainment.status_transitions,
        attainment.carry_over_shortfall,
    ),
    "Trends": (
        growth.monthly_growth,
        growth.trailing_sales,
        growth.agent_cohorts,
        company.calendar_rollup,
        company.approx_sales_reach,
        company.sales_reach_between,
    ),
    "Products": (
        ranking.top_products_per_agent,
        ranking.product_abc_classes,
        ranking.approx_best_sellers,
        mix.product_mix_cube,
        mix.price_volume_bridge,
        affinity.products_sold_together,
        affinity.frequent_bundles,
        affinity.product_families,
    ),
    "Pricing": (
        discounts.discount_bands,
        discounts.approx_discount_quantiles,
        discounts.discount_at_historic_price,
        outliers.price_outliers,
        effects.discount_response,
        effects.agent_discount_effects,
    ),
    "Sign-ins": (
        accounts.match_accounts,
        accounts.shared_credentials,
        tampering.flag_tampered_logins,
        guessing.logins_after_failures,
        views.views_without_sign_in,
        exposure.trace_account_exposure,
    ),
    "Models": (
        outlook.predict_target_attainment,
        forecast.forecast_agent_sales,
        segments.segment_agents,
        recommendations.recommend_products,
        unusual_sales.score_unusual_sales,
        hostile_logins.classify_hostile_logins,
    ),
    "Streams": (
        dashboard.stream_dashboard,
        tills.stream_load_sales,
        tills.stream_hourly_sales,
        logins.stream_failed_login_bursts,
        logins.stream_login_landings,
        sessions.stream_dashboard_sessions,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in SUBJECTS.values() for job in jobs}
