"""End-to-end tests for the five standard jobs and their refresh, using synthetic CSV input."""

import csv
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import shelflens
from shelflens.__main__ import main
from shelflens.plans import (
    best_apps,
    catalogue_sentiment,
    clean_catalogue,
    genre_metrics,
    refresh,
    sentiment_report,
)
from shelflens.storage.sinks import WriteError
from tests.awkward_store import CATALOGUE_HEADER, REVIEW_HEADER
from tests.builders import data_files
from tests.comparison import NAN, assert_rows, collect_rows
from tests.interruptions import stopped_at_commit

CATALOGUE_CSV = f"""{CATALOGUE_HEADER}
Alpha,ART,4.1,159,19M,"10,000+",Free,0,Everyone,Art;Craft,"January 7, 2018",1.0,4.0
Beta,ART,NaN,3,201k,1+,Paid,$4.99,Everyone,Art,"May 15, 2018",1.0,4.0
Gamma,GAME;KIDS,5.0,7.9,Varies with device,1+,Free,0,Teen,Action,"July 25, 2018",NaN,4.0
Shifted,1.9,19,3.0M,1+,Free,0,Everyone,Art,"February 11, 2018",1.0,4.0
Alpha,ART,4.0,159,8.7K,1+,Paid,$0.99,Everyone,Art;Craft,"March 07, 2018",1.0,4.0
Gap,TOOL,4.9,5,1.2G,1+,Free,0,Teen,Tools,"March 7, 2018",,4.0
 Odd § name,TOOL,4.5,many,5M,1+,Paid,$2.50,Teen,Tools;,"Sept 3, 2018",1.0,4.0
"""
REVIEWS_CSV = f"""{REVIEW_HEADER}
Alpha,good,Positive,0.5,0.5
Alpha,half scored,Positive,1,nan
Alpha,nan,nan,nan,nan
Beta,nan,nan,nan,nan
Gamma,bad,Negative,-1.0,1.0
Gamma,unsure,Negative,NaN,1.0
"""
EXPECTED_GENRE_METRICS = [
    ("Action", 1, 5.0, NAN),
    ("Art", 2, 4.05, 0.5),
    ("Craft", 2, 4.05, 0.5),
]
EXPECTED_MANIFEST = [
    ("average_sentiment_report", 3, 3),
    ("best_apps_export", 4, 3),
    ("clean_catalogue", 5, 4),
    ("catalogue_sentiment_export", 5, 4),
    ("genre_metrics_export", 3, 3),
]


def write(file: Path, text: str) -> str:
    file.write_text(text, encoding="utf-8")
    return str(file)


@pytest.fixture
def catalogue(tmp_path) -> str:
    return write(tmp_path / "catalogue.csv", CATALOGUE_CSV)


@pytest.fixture
def reviews(tmp_path) -> str:
    return write(tmp_path / "reviews.csv", REVIEWS_CSV)


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


def test_report_skips_placeholders_but_keeps_their_apps(spark, reviews):
    assert_rows(
        sentiment_report.run(spark, reviews),
        [("Alpha", 0.75), ("Beta", None), ("Gamma", NAN)],
    )
    assert spark.table("reviews").count() == 6


def test_report_preserves_numeric_app_names_as_strings(spark, tmp_path):
    path = write(tmp_path / "numbers.csv", f"{REVIEW_HEADER}\n007,a,b,1,1\n7,a,b,0,1\n")
    assert_rows(sentiment_report.run(spark, path), [("007", 1.0), ("7", 0.0)])


def test_clean_catalogue_casts_and_renames_columns_of_complete_listings(
    spark, catalogue
):
    cleaned_df = clean_catalogue.run(spark, catalogue)
    assert ", ".join(map(" ".join, cleaned_df.dtypes)) == clean_catalogue.CLEAN_SCHEMA
    assert_rows(
        cleaned_df.select(
            "app",
            "category",
            "rating",
            "reviews",
            "size",
            "price",
            "genres",
            "last_updated",
        ),
        [
            (
                "Alpha",
                ["ART"],
                4.1,
                159,
                19.0,
                None,
                ["Art", "Craft"],
                datetime(2018, 1, 7),
            ),
            ("Beta", ["ART"], NAN, 3, 0.0, 4.49, ["Art"], datetime(2018, 5, 15)),
            (
                "Gamma",
                ["GAME", "KIDS"],
                5.0,
                7,
                0.0,
                None,
                ["Action"],
                datetime(2018, 7, 25),
            ),
            (
                "Alpha",
                ["ART"],
                4.0,
                159,
                8.7,
                0.89,
                ["Art", "Craft"],
                datetime(2018, 3, 7),
            ),
            (" Odd § name", ["TOOL"], 4.5, None, 5.0, 2.25, ["Tools", ""], None),
        ],
    )


def test_best_apps_writes_single_file(spark, catalogue, output):
    best_apps.run(spark, catalogue, str(output), single_file=True)
    [file] = data_files(output / "best_apps")
    assert file.read_text(encoding="utf-8").splitlines() == [
        "App§Category§Rating§Reviews§Size§Installs§Type§Price§ContentRating§Genres§LastUpdated§CurrentVer§AndroidVer",
        "Gamma§GAME;KIDS§5.0§7.9§Varies with device§1+§Free§0§Teen§Action§July 25, 2018§NaN§4.0",
        '" Odd § name"§TOOL§4.5§many§5M§1+§Paid§$2.50§Teen§Tools;§Sept 3, 2018§1.0§4.0',
        "Alpha§ART§4.1§159§19M§10,000+§Free§0§Everyone§Art;Craft§January 7, 2018§1.0§4.0",
        "Alpha§ART§4.0§159§8.7K§1+§Paid§$0.99§Everyone§Art;Craft§March 07, 2018§1.0§4.0",
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_best_apps_preserves_sort_order_across_files(spark, sample_dir, output):
    best_apps.best_apps_export(spark, sample_dir, str(output))
    lines_per_file = [
        file.read_text(encoding="utf-8").splitlines()[1:] for file in data_files(output)
    ]
    ratings = [
        float(fields[2])
        for lines in lines_per_file
        for fields in csv.reader(lines, delimiter="§", escapechar="\\")
    ]
    assert len(lines_per_file) > 1 and ratings == sorted(ratings, reverse=True)


def test_catalogue_with_sentiment_keeps_every_listing(
    spark, catalogue, reviews, output
):
    output_df = catalogue_sentiment.run(
        spark, catalogue, reviews, str(output), single_file=True
    )
    expected = [
        ("Alpha", 0.5),
        ("Alpha", 0.5),
        ("Beta", None),
        ("Gamma", NAN),
        (" Odd § name", None),
    ]
    assert_rows(output_df.select("app", "average_sentiment_polarity"), expected)
    assert_rows(
        spark.sql("SELECT * FROM applications LEFT JOIN reviews USING (app)"),
        collect_rows(output_df),
    )
    [file] = data_files(output)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "GZIP"
    assert pq.read_schema(file).names[-2:] == [
        "Minimum_Android_Version",
        "Average_Sentiment_Polarity",
    ]


def test_genre_metrics_exclude_apps_with_only_malformed_reviews(
    spark, catalogue, reviews, output
):
    assert_rows(
        genre_metrics.run(spark, catalogue, reviews, str(output)),
        EXPECTED_GENRE_METRICS,
    )


def test_rerun_overwrites_previous_output(spark, catalogue, output):
    best_apps.run(spark, catalogue, str(output))
    write(Path(catalogue), CATALOGUE_CSV.replace("Alpha,ART,4", "Alpha,ART,3"))
    assert best_apps.run(spark, catalogue, str(output)).count() == 2


def test_failed_write_raises_error_with_cause(spark, catalogue):
    unwritable_path = f"{catalogue}/below-a-file"
    with pytest.raises(
        WriteError, match="could not write .*below-a-file/best_apps: .+"
    ) as exc_info:
        best_apps.run(spark, catalogue, unwritable_path)
    assert exc_info.value.__cause__ is not None
    with pytest.raises(SystemExit, match="could not write"):
        best_apps.main([catalogue, unwritable_path])


def test_refresh_output_matches_standalone_jobs(
    spark, catalogue, reviews, output, tmp_path
):
    assert_rows(refresh.run(spark, catalogue, reviews, str(output)), EXPECTED_MANIFEST)
    expected_by_folder = {
        refresh.REPORT_FOLDER: collect_rows(sentiment_report.run(spark, reviews)),
        refresh.CATALOGUE_FOLDER: collect_rows(clean_catalogue.run(spark, catalogue)),
        catalogue_sentiment.FOLDER: collect_rows(
            catalogue_sentiment.run(spark, catalogue, reviews, str(tmp_path))
        ),
        genre_metrics.FOLDER: EXPECTED_GENRE_METRICS,
    }
    for folder, expected in expected_by_folder.items():
        assert_rows(spark.read.parquet(str(output / folder)), expected)


def test_refresh_detects_changed_input(spark, catalogue, reviews, output):
    refresh.run(spark, catalogue, reviews, str(output))
    write(Path(reviews), REVIEWS_CSV + "Delta,new,Neutral,0,0\n")
    expected = [("average_sentiment_report", 4, 4), *EXPECTED_MANIFEST[1:]]
    assert_rows(refresh.run(spark, catalogue, reviews, str(output)), expected)


def test_interrupted_refresh_of_changed_input_leaves_no_manifest(
    spark, catalogue, reviews, output
):
    refresh.run(spark, catalogue, reviews, str(output))
    write(Path(reviews), REVIEWS_CSV + "Delta,new,Neutral,0,0\n")
    with stopped_at_commit(1):
        refresh.run(spark, catalogue, reviews, str(output))
    assert list((output / refresh.MANIFEST_FOLDER).iterdir()) == []
    assert_rows(refresh.read_manifest(spark, str(output)), [])


def test_refresh_skips_file_restore_when_input_is_unchanged(
    spark, awkward_dir, output, monkeypatch
):
    initial_manifest = collect_rows(
        refresh.refresh_all_outputs(spark, awkward_dir, str(output))
    )
    monkeypatch.delattr(refresh, "restore_both")
    assert_rows(
        refresh.refresh_all_outputs(spark, awkward_dir, str(output)), initial_manifest
    )


def test_preview_does_not_truncate_long_values(spark, tmp_path, capsys):
    name = "A name that is far longer than twenty characters"
    clean_catalogue.main(
        [write(tmp_path / "long.csv", CATALOGUE_CSV.replace("Gamma", name))]
    )
    assert name in capsys.readouterr().out


def test_average_sentiment_excludes_empty_review_records(spark, tmp_path):
    path = write(tmp_path / "gaps.csv", f"{REVIEW_HEADER}\n,,,,\n,,,NaN,\nAlpha,,,1,\n")
    assert_rows(catalogue_sentiment.read_sentiment(spark, path), [("Alpha", 1.0)])


def test_job_runs_as_standalone_module(spark, catalogue, reviews, output):
    command = [
        sys.executable,
        "-m",
        genre_metrics.__name__,
        catalogue,
        reviews,
        str(output),
        "--single-file",
    ]
    result = subprocess.run(
        [*command, "--conf", "spark.master=local[2]"],
        cwd=Path(shelflens.__file__).parent.parent,
        capture_output=True,
        check=True,
        text=True,
        timeout=300,
    )
    assert "Craft" in result.stdout and len(data_files(output)) == 1
    assert_rows(
        spark.read.parquet(str(output / genre_metrics.FOLDER)), EXPECTED_GENRE_METRICS
    )


def test_jobs_preserve_other_files_in_shared_output_folder(spark, awkward_dir, output):
    output.mkdir()
    write(output / "notes.txt", "not written by any job")
    for job_name in (
        "catalogue_csv_ingest",
        "review_csv_ingest",
        "catalogue_validation",
        "rating_band_table",
    ):
        main([job_name, awkward_dir, "--output-dir", str(output)])
    expected = {
        "notes.txt",
        "landed_catalogue",
        "landed_reviews",
        "validated_catalogue",
        "rating_band_table",
    }
    assert {entry.name for entry in output.iterdir()} == expected
