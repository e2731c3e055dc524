"""Command line: ``python -m ledgerpoint <job> [options]``.

Examples::

    python -m ledgerpoint report --report customer_profile \\
        --shoppers data/shoppers.parquet --purchases data/purchases.parquet --out out/profile
    python -m ledgerpoint report-from-files --report customer_totals \\
        --landing landing/ --out out/totals
    python -m ledgerpoint outliers --points landing/ --delivered --r 25 --k 3 --out out/outliers
    python -m ledgerpoint kmeans --points data/plane_points.parquet \\
        --seeds seeds/ --prefix out/kmeans
"""

from __future__ import annotations

import argparse

from ledgerpoint.plans import jobs
from ledgerpoint.session import build_session

REPORTS = ["customer_totals", "customer_profile", "customer_spend_range",
           "spend_by_age_gender", "least_active_customers", "active_customer_profile",
           "country_size_extremes"]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerpoint")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("report")
    p.add_argument("--report", choices=REPORTS, required=True)
    p.add_argument("--shoppers", required=True)
    p.add_argument("--purchases", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("report-from-files")
    p.add_argument("--report", choices=REPORTS, required=True)
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("age-range-lines")
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("outliers")
    p.add_argument("--points", required=True)
    p.add_argument("--delivered", action="store_true",
                   help="points are delivered text files or a landing table")
    p.add_argument("--out", required=True)
    p.add_argument("--r", type=int, required=True)
    p.add_argument("--k", type=int, required=True)

    p = sub.add_parser("kmeans")
    p.add_argument("--points", required=True)
    p.add_argument("--delivered", action="store_true",
                   help="points are delivered text files or a landing table")
    p.add_argument("--seeds", required=True)
    p.add_argument("--prefix", required=True)
    p.add_argument("--max-rounds", type=int, default=6)
    p.add_argument("--tol", type=float, default=0.1)

    p = sub.add_parser("generate-transactions")
    p.add_argument("--counts", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--seed", type=int, default=0)

    p = sub.add_parser("ingest")
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("strict-load")
    p.add_argument("--landing", required=True)
    p.add_argument("--kind", choices=["customers", "transactions", "points"], required=True)
    p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(f"ledgerpoint-{args.job}", master=args.master)
    if args.job == "report":
        jobs.customer_report_job(spark, args.shoppers, args.purchases, args.out, args.report)
    elif args.job == "report-from-files":
        jobs.customer_report_from_files_job(spark, args.landing, args.out, args.report)
    elif args.job == "age-range-lines":
        jobs.customer_lines_in_age_range_job(spark, args.landing, args.out)
    elif args.job == "outliers":
        jobs.distance_outliers_job(spark, args.points, args.out, args.r, args.k,
                                   args.delivered)
    elif args.job == "kmeans":
        jobs.kmeans_job(spark, args.points, args.seeds, args.prefix, args.max_rounds, args.tol,
                        args.delivered)
    elif args.job == "generate-transactions":
        jobs.generate_transactions_job(spark, args.counts, args.out, args.seed)
    elif args.job == "ingest":
        jobs.ingest_job(spark, args.landing, args.out)
    elif args.job == "strict-load":
        jobs.strict_load_job(spark, args.landing, args.kind, args.out)


if __name__ == "__main__":
    main()
