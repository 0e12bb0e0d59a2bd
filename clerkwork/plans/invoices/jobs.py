"""Jobs that integrate the ERP with the approval service."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from clerkwork.operators.scratch import materialize
from clerkwork.plans.invoices import authorization, delays, statuses
from clerkwork.plans.invoices.authorization import REQUEST_KEY
from clerkwork.plans.invoices.delays import DelayModel
from clerkwork.sinks.exports import posting
from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables


def list_awaiting_invoices(tables: Tables, store: Store) -> None:
    """List the invoices awaiting authorization. Overwrites ``awaiting``, highest id first."""
    awaiting = authorization.awaiting_list(
        tables["supplier_invoices"], tables["party_info"]
    )
    store.publish(awaiting=awaiting)


def load_statuses(tables: Tables, store: Store) -> None:
    """Load the approval service's status documents. Overwrites ``statuses`` and ``quarantine``."""
    parsed = statuses.parse_documents(tables["tool_files"])
    store.publish(
        statuses=statuses.get_latest_statuses(parsed),
        quarantine=statuses.get_invalid_documents(parsed),
    )


def request_approvals(tables: Tables, store: Store, to: str | None = None) -> None:
    """Build approval requests for pending invoices that have no status in the approval service.

    Appends only new requests to ``requests``. After the commit, they are published as JSON Lines
    in a new directory under ``to``, which defaults to the ``outbox`` subdirectory.
    """
    documents = statuses.get_valid_documents(
        statuses.parse_documents(tables["tool_files"])
    )
    requests = authorization.build_approval_requests(
        tables["supplier_invoices"], tables["party_info"], documents
    )
    with posting(store, to or f"{store.root}/outbox") as (transaction, export_dir):
        transaction.append_new("requests", requests, REQUEST_KEY)
        transaction.written("requests").select("request_body").write.text(export_dir)


def sync_approvals(tables: Tables, store: Store) -> None:
    """Authorize the pending invoices that the approval service has accepted.

    Appends them to ``authorized``, so none is authorized twice. Overwrites ``outcomes``,
    ``supplier_invoices`` (a copy with the steps closed), ``unknown_invoices`` and ``quarantine``.
    """
    source_invoices = tables["supplier_invoices"]
    invoices = source_invoices
    if store.has("authorized"):
        invoices = authorization.authorize_invoices(
            source_invoices, store.read("authorized")
        )
    parsed = statuses.parse_documents(tables["tool_files"])
    with store.transaction() as transaction:
        transaction.replace("quarantine", statuses.get_invalid_documents(parsed))
        latest_statuses = materialize(statuses.get_latest_statuses(parsed))
        transaction.replace(
            "outcomes",
            authorization.determine_approval_outcomes(invoices, latest_statuses),
        )
        transaction.replace(
            "unknown_invoices", latest_statuses.join(source_invoices, "objid", "anti")
        )
        accepted = (
            transaction.read("outcomes").where("outcome = 'AUTHORIZE'").drop("outcome")
        )
        transaction.append("authorized", accepted)
        transaction.replace(
            "supplier_invoices", authorization.authorize_invoices(invoices, accepted)
        )


def model_delays(tables: Tables, store: Store, cutoff: datetime) -> None:
    """Train the delay model on invoices accepted before the cutoff and score later requests.

    Saves the model as ``overall`` and ``paces``, then overwrites ``predictions`` and ``errors``.
    """
    latest_statuses = statuses.get_latest_statuses(
        statuses.parse_documents(tables["tool_files"])
    )
    requested = delays.with_delays(tables["supplier_invoices"], latest_statuses)
    examples = materialize(delays.select_model_features(requested))
    train_df = examples.where(
        F.isnotnull("actual_hours") & (F.col("accepted_at") < cutoff)
    )
    model = DelayModel.fit(train_df)
    with store.transaction() as transaction:
        transaction.replace("overall", model.overall)
        transaction.replace("paces", model.paces)
        saved_model = DelayModel(transaction.read("overall"), transaction.read("paces"))
        test_df = examples.where(F.col("created_at") >= cutoff)
        transaction.replace("predictions", saved_model.predict(test_df))
        transaction.replace(
            "errors", delays.compute_prediction_errors(transaction.read("predictions"))
        )
