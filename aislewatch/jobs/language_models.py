"""Language models as DataFrame transformations, so that model calls run on executors.

A request has an `ask_id`, a `question`, a pipeline `step` and the chat `messages` to send. The
model adds a `reply` column, which is null if there is no response.
"""

import json
import logging
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field
from enum import StrEnum

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, pandas_udf, to_json

from aislewatch.functions.columns import switch
from aislewatch.primitives.staging import materialize

LanguageModel = Callable[[DataFrame], DataFrame]


class Step(StrEnum):
    WRITE_SQL = "write_sql"
    FIX_SQL = "fix_sql"
    WORD_ANSWER = "word_answer"


@dataclass(frozen=True)
class ChatModel:
    """Calls a live model. `complete` maps a list of `role` and `content` dicts to a reply.

    Conversations are deduplicated and sent by at most `concurrency` tasks at a time. Replies are
    materialized immediately so that recomputation doesn't repeat billable calls.
    """

    complete: Callable[[list[dict]], str | None]
    concurrency: int = 16

    def __call__(self, requests: DataFrame) -> DataFrame:
        @pandas_udf("string")
        def generate_replies(conversations: pd.Series) -> pd.Series:
            return conversations.map(lambda text: self.complete(json.loads(text)))

        keyed_requests = requests.withColumn("conversation", to_json("messages"))
        deduplicated = (
            keyed_requests.select("conversation")
            .distinct()
            .repartition(self.concurrency)
        )
        replies = materialize(
            deduplicated.withColumn("reply", generate_replies("conversation"))
        )
        return keyed_requests.join(replies, "conversation", "left").drop("conversation")


@dataclass(frozen=True)
class ChatEndpoint:
    """A `complete` callable for any service that implements the chat completions API."""

    url: str
    model: str
    api_key: str | None = field(default=None, repr=False)
    timeout_s: float = 60.0
    pauses_s: tuple[float, ...] = (0.0, 1.0, 5.0)

    def __call__(self, messages: list[dict]) -> str | None:
        body = json.dumps({"model": self.model, "messages": messages, "temperature": 0})
        request = urllib.request.Request(self.url, body.encode())
        request.add_header("Content-Type", "application/json")
        if self.api_key:
            request.add_unredirected_header("Authorization", f"Bearer {self.api_key}")
        for backoff_s in self.pauses_s:
            time.sleep(backoff_s)
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_s
                ) as response:
                    return json.load(response)["choices"][0]["message"]["content"]
            except (OSError, ValueError, LookupError) as error:
                logging.getLogger(__name__).warning(
                    "no reply from %s: %s", self.url, error
                )
        return None


def recorded_model(requests: DataFrame) -> DataFrame:
    """Replay each request's recorded `replies`, one per SQL attempt. The answer step gets null.

    Use this to rerun past conversations offline against the current history.
    """
    replies_by_step = {
        Step.WRITE_SQL: get("replies", 0),
        Step.FIX_SQL: get("replies", 1),
    }
    return requests.withColumn("reply", switch("step", replies_by_step))
