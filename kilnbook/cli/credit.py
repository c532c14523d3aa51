"""CLI commands for the credit scoring jobs."""

from datetime import datetime

from kilnbook.cli.invocation import TABLE_OPTIONS, CommandGroup, Invocation
from kilnbook.models import default_risk, scorecard
from kilnbook.operators.scorers import make_formula_scorer
from kilnbook.plans.credit import calls, history, refresh
from kilnbook.sources.folder_table import FileTable
from kilnbook.streaming import credit as streams

commands = CommandGroup()


@commands.add("--data", "--folder", "--seed")
def answer_calls(call: Invocation) -> None:
    """Validate scoring calls and write responses for the valid ones."""
    calls.score_calls(call.dataset("score_requests"), call.folder, call.options.seed)


@commands.add("--data", "--folder", "--seed")
def resume_unanswered(call: Invocation) -> None:
    """Score the valid requests that are still pending."""
    requests = call.dataset("score_requests")
    responses = call.dataset("score_responses")
    calls.score_pending_requests(requests, responses, call.folder, call.options.seed)


@commands.add("--data", "--folder", *TABLE_OPTIONS, "--seed", "--now", "--scorer")
def credit_insert(call: Invocation) -> None:
    """Score batches of applicants and insert them as new customers."""
    requests = call.dataset("score_requests")
    rejected_path = f"{call.folder}/rejected_batches"
    opts = call.options
    calls.score_and_insert_applicants(
        requests, call.customers(), rejected_path, opts.seed, opts.now, opts.scorer
    )


@commands.add("--folder", *TABLE_OPTIONS, "--seed", "--scorer")
def credit_refresh(call: Invocation) -> None:
    """Score the customers who have no score."""
    refresh.refresh_credit_scores(
        call.customers(), call.folder, call.options.seed, scorer=call.options.scorer
    )


@commands.add("--data", "--folder", *TABLE_OPTIONS, "--seed", "--now", "--scorer")
def credit_reload(call: Invocation) -> None:
    """Reload all customers from the customer feed, then score them."""
    feed = call.dataset("customer_feed")
    opts = call.options
    refresh.refresh_credit_scores(
        call.customers(), call.folder, opts.seed, feed, opts.now, opts.scorer
    )


@commands.add("--data", "--folder", *TABLE_OPTIONS, "--seed", "--now", "--scorer")
def rescore_due(call: Invocation) -> None:
    """Score the customers whose score is missing or at least 90 days old."""
    responses = call.dataset("score_responses")
    opts = call.options
    now = opts.now or datetime.now()
    refresh.rescore_due(
        call.customers(),
        responses,
        call.folder,
        now,
        seed=opts.seed,
        scorer=opts.scorer,
    )


@commands.add("--folder", *TABLE_OPTIONS, "--seed", "--scorer", "--batch-size")
def score_all(call: Invocation) -> None:
    """Score all customers and write the results without modifying the customers table."""
    scorer = call.options.scorer or make_formula_scorer(call.options.seed)
    refresh.score_with_custom_scorer(
        call.customers().read(),
        f"{call.folder}/scores",
        scorer,
        call.options.batch_size,
    )


@commands.add("--data", "--folder", *TABLE_OPTIONS, "--now")
def merge_feed(call: Invocation) -> None:
    """Upsert the customer feed into the customers table, preserving scores that are still valid."""
    refresh.merge_feed(
        call.dataset("customer_feed"), call.customers(), call.folder, call.options.now
    )


@commands.add("--data", "--folder", *TABLE_OPTIONS)
def apply_responses(call: Invocation) -> None:
    """Update each existing customer with the score from their latest response."""
    refresh.apply_responses(
        call.dataset("score_responses"), call.customers(), call.folder
    )


@commands.add("--data", "--folder")
def grade_history(call: Invocation) -> None:
    """Write each customer's grade history as validity periods."""
    history.write_grade_history(
        call.dataset("score_responses"), f"{call.folder}/grade_history"
    )


@commands.add("--data", "--folder")
def train_default_model(call: Invocation) -> None:
    """Train a default risk model on historical loans and save it with its test metrics."""
    default_risk.train_default_model(
        call.dataset("loan_outcomes"), f"{call.folder}/default_model"
    )


@commands.add("--data", "--folder", *TABLE_OPTIONS)
def scorecard_refresh(call: Invocation) -> None:
    """Fit a scorecard on historical loans and apply it to unscored customers."""
    scorecard.refresh_with_scorecard(
        call.dataset("loan_outcomes"), call.customers(), call.folder
    )


@commands.add(
    "--data",
    "--folder",
    *TABLE_OPTIONS,
    "--seed",
    "--now",
    "--every",
    "--fold",
    "--output",
)
def stream_credit(call: Invocation) -> None:
    """Run the streams that score requests, join requests to responses and upsert scores into the customers table."""
    requests = call.stream("score_requests")
    responses = call.stream("score_responses")
    opts = call.options
    call.finish_streams(
        answers=streams.score_requests(
            requests, f"{call.folder}/scoring", opts.seed, every=opts.every
        ),
        outcomes=streams.match_responses(
            requests, responses, f"{call.folder}/matching", every=opts.every
        ),
        customers=streams.upsert_scores(
            responses, call.customers(), f"{call.folder}/upserts", opts.now, opts.every
        ),
    )


@commands.add("--folder", "--table")
def fold_scores(call: Invocation) -> None:
    """Merge the stream-credit score log into a file-based customers table. Run while the stream is stopped."""
    streams.merge_score_log(
        FileTable(call.spark, call.options.table), f"{call.folder}/upserts"
    )
