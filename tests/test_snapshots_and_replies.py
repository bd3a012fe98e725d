"""Snapshot upserts, model request bodies and reply parsing."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from branchlens.sources.tables import read_table
from tests.conftest import data_dir


def test_requests_are_sent_once(spark, scratch_dir):
    from branchlens.plans import reports

    log = os.path.join(scratch_dir, "sent")

    def counted(bodies):
        bodies = list(bodies)
        with open(log, "a") as file:
            file.write("x" * len(bodies))
        return [(503, None) for _ in bodies]

    for job in (reports.ai_executive_report, reports.ai_question_answers):
        replies = job(spark, data_dir("sf0.001"), counted)
        sent = os.path.getsize(log)
        assert len(replies.collect()) == len(replies.collect()) > 0 and os.path.getsize(log) == sent


def test_question_prompts_skip_empty_questions(spark):
    from branchlens.plans import reports

    prompts = reports.question_prompts(spark, data_dir("odd"))
    questions = read_table(spark, data_dir("odd"), "analyst_questions")
    asked = questions.where(F.col("question").isNotNull() & (F.col("question") != "")).count()
    assert prompts.count() <= asked
    assert prompts.where(F.col("prompt").isNull()).count() == 0
