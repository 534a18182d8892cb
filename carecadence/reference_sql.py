"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``.sql`` file beside a job's code states what the job returns in plain
SQL over the tables (DuckDB dialect). Files may use the results of other
files by name; ``reference_sql`` inlines those as common table expressions
and fills in the run parameters.
"""

from __future__ import annotations

import re
from pathlib import Path

from carecadence.settings import RunSettings

HERE = Path(__file__).parent

# Query name -> (file, names of the other queries it reads).
FILES: dict[str, tuple[str, tuple[str, ...]]] = {
    "observation_readings": ("operators/observation_readings.sql", ()),
    "best_reading_per_mother": ("operators/best_reading_per_mother.sql", ("observation_readings",)),
    "closing_condition_matches": ("operators/closing_condition_matches.sql", ()),
    "contacted_today": ("operators/contacted_today.sql", ()),
    "anc_due_list": ("plans/anc_due_list.sql",
                     ("best_reading_per_mother", "closing_condition_matches", "contacted_today")),
    "contact_split": ("operators/contact_split.sql", ()),
    "server_names": ("operators/server_names.sql", ()),
    "send_outcomes": ("operators/send_outcomes.sql", ()),
    "number_failure_history": ("operators/number_failure_history.sql", ()),
    "ledger_daily_status_counts": ("operators/ledger_daily_status_counts.sql", ()),
    "repeat_contacts_same_day": ("operators/repeat_contacts_same_day.sql", ()),
    "ledger_duplicate_inserts": ("operators/ledger_duplicate_inserts.sql", ()),
    "template_send_summary": ("operators/template_send_summary.sql", ()),
    "duplicate_observation_rows": ("operators/duplicate_observation_rows.sql", ()),
    "identifier_conflicts": ("operators/identifier_conflicts.sql", ()),
    "gateway_log_entries": ("operators/gateway_log_entries.sql", ()),
    "outreach_outcome_pivot": ("operators/outreach_outcome_pivot.sql", ()),
    "observations_per_source_daily": ("operators/observations_per_source_daily.sql", ()),
    "outreach_reconciliation": ("operators/outreach_reconciliation.sql", ()),
    "reminder_effect": ("operators/reminder_effect.sql", ()),
    "pregnancy_register": ("operators/pregnancy_register.sql", ()),
    "ledger_gateway_mismatch": ("operators/ledger_gateway_mismatch.sql", ()),
}


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def parameters(s: RunSettings) -> dict:
    return {
        "as_of": s.as_of.isoformat(),
        "visit_floor": s.visit_floor.isoformat(),
        "lmp_floor": s.lmp_floor.isoformat(),
        "next_visit": s.next_visit.isoformat(),
        "lead_days": s.lead_days,
        "template_id": s.template_id,
        "code_system": s.code_system,
        "lmp_codes": _quoted(s.lmp_codes),
        "age_codes": _quoted(s.age_codes),
        "closing_codes": _quoted(s.closing_codes),
        "day": s.day.isoformat(),
        "followup_days": s.followup_days,
        "effect_end": s.effect_end.isoformat(),
        "pregnancy_days": s.pregnancy_days,
        "pregnancy_gap": s.pregnancy_gap,
        "source_domain": s.source_domain,
        "source_domain_re": re.escape(s.source_domain),
        "local_run_time": s.local_run_time.strftime("%Y-%m-%d %H:%M:%S"),
    }


def _body(name: str, s: RunSettings) -> str:
    path, _ = FILES[name]
    return (HERE / path).read_text().format(**parameters(s)).strip().rstrip(";")


def _dependencies(name: str) -> list[str]:
    order: list[str] = []

    def visit(n):
        for d in FILES[n][1]:
            visit(d)
            if d not in order:
                order.append(d)

    visit(name)
    return order


def reference_sql(name: str, settings: RunSettings | None = None) -> str:
    """Full SQL of query ``name`` with its dependencies inlined."""
    s = settings or RunSettings()
    deps = _dependencies(name)
    if not deps:
        return _body(name, s)
    ctes = ",\n".join(f"{d} AS (\n{_body(d, s)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(name, s)}\n)"


def names() -> list[str]:
    return list(FILES)
