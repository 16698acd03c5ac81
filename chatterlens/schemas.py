"""Declared schemas of the raw inputs, so streams never infer types."""

from __future__ import annotations

POST_USER = (
    "struct<id:bigint,name:string,screen_name:string,description:string,lang:string,"
    "location:string,verified:boolean,friends_count:int,favourites_count:int,"
    "followers_count:int,statuses_count:int,created_at:timestamp>"
)

POSTS = (
    "post_id bigint, created_at timestamp, received_at timestamp, lang string, text string, "
    f"hashtags array<string>, user {POST_USER}, "
    "geo struct<latitude:double,longitude:double>, place struct<name:string,country:string>"
)

ACCESS_LINES = "source_file string, byte_offset bigint, value string"

WORD_LISTS = "list_name string, line_no int, word string"

TRACK_TERMS = "term string, topic string"

FEED_LINES = "line_id bigint, channel string, received_at timestamp, value string"

CORPUS_LINES = "file_name string, line_no int, value string"

LABELED_SENTENCES = "sentence_id bigint, split string, text string, label int"

TABLE_SCHEMAS = {
    "posts": POSTS,
    "access_lines": ACCESS_LINES,
    "word_lists": WORD_LISTS,
    "track_terms": TRACK_TERMS,
    "cluster_feed": FEED_LINES,
    "regression_feed": FEED_LINES,
    "corpus_lines": CORPUS_LINES,
    "labeled_sentences": LABELED_SENTENCES,
}
