"""Polling jobs that fetch missing data from a web service, land the responses and load them.

A poll loads only up to its first failed request. The next poll or a restarted job resumes from
the stored data, so the failed range is retried. Failed responses are quarantined.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.times import to_epoch
from shopledger.operators.call_feed import extract_call_records
from shopledger.operators.cursors import (
    CallRules,
    MarketingLoadConfig,
    get_pending_shop_ranges,
)
from shopledger.operators.marketing_feed import (
    DAY_KEY,
    get_latest_day_records,
    extract_day_records,
)
from shopledger.plans.fetching import (
    build_call_requests,
    land_answers,
    build_marketing_requests,
    build_epoch_range,
)
from shopledger.plans.marketing import replace_days
from shopledger.plans.quarantine import CALL_FEED, MARKETING_FEED, write_to_quarantine
from shopledger.session import checkpointed
from shopledger.sources.services import RangeService
from shopledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PollResult:
    """A poll's ``loaded`` rows and its ``failed`` requests with their verdicts."""

    loaded: DataFrame
    failed: DataFrame


def poll_calls(
    warehouse: Warehouse,
    service: RangeService,
    folder: str,
    now: datetime,
    delay_seconds: int = 0,
    rules: CallRules = CallRules(),
) -> PollResult:
    """Append calls newer than the latest stored call and land the responses in ``folder``.

    ``delay_seconds`` gives in-progress calls time to finish before they are fetched.
    """
    start_epoch = rules.resume_second(warehouse.calls.newest())
    end_epoch = to_epoch(now) - delay_seconds
    requests_df = build_call_requests(
        build_epoch_range(warehouse.spark, start_epoch, end_epoch), rules
    )
    landing = land_answers(
        CALL_FEED, service, requests_df, folder, now, keep_bad_answers=True
    )
    if landing.rejects:
        write_to_quarantine(warehouse, CALL_FEED, landing.decoded)
    if landing.failures:
        log.warning(
            "requests for calls failed and will be sent again: %s", landing.failures
        )
        end_epoch = landing.failed.agg(F.min("date_from")).first()[0] - 1
    pending_df = landing.decoded.filter(
        f"date_to <= {end_epoch} AND start BETWEEN {start_epoch} AND {end_epoch}"
    )
    records_df = extract_call_records(pending_df).distinct()
    warehouse.calls.append(records_df)
    return PollResult(records_df, landing.failed)


def poll_marketing(
    warehouse: Warehouse,
    service: RangeService,
    folder: str,
    now: datetime,
    shops: DataFrame,
    rules: MarketingLoadConfig = MarketingLoadConfig(),
) -> PollResult:
    """Load each shop from its last cost date through yesterday; ``loaded`` holds shop and date.

    Up-to-date shops are skipped, and a failed request for one shop does not block the others.
    """
    ranges_df = get_pending_shop_ranges(
        shops, warehouse.cost_per_day.read(), now.date(), rules
    )
    requests_df = build_marketing_requests(ranges_df, rules)
    landing = land_answers(
        MARKETING_FEED, service, requests_df, folder, now, keep_bad_answers=True
    )
    if landing.rejects:
        write_to_quarantine(warehouse, MARKETING_FEED, landing.decoded)
    pending_df = landing.decoded.filter("date BETWEEN date_from AND date_to")
    if landing.failures:
        log.warning(
            "marketing requests failed and will be sent again: %s", landing.failures
        )
        cutoffs_df = landing.failed.groupBy("shop").agg(
            F.min("date_from").alias("stop")
        )
        pending_df = pending_df.join(cutoffs_df, "shop", "left").filter(
            "stop IS NULL OR date_from < stop"
        )
    days_df = checkpointed(get_latest_day_records(extract_day_records(pending_df)))
    replace_days(warehouse, days_df)
    return PollResult(days_df.select(*DAY_KEY), landing.failed)
