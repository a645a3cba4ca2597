"""Plain-Python restatements of queries whose rules SQL cannot state simply.

Lists are decoded with ``ast.literal_eval`` and hashtags split with Python's
own ``str.split``/``str.strip``, the rules the Spark expressions reproduce.
Everything here is row-at-a-time Python over small tables, used only to check
the Spark jobs.
"""

from __future__ import annotations

import ast
import json
import datetime as dt
import re
from collections import Counter, defaultdict

import pandas as pd

INT = re.compile(r"-?[0-9]+")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
NA_COLUMNS = {"audio_inclusion", "view_count", "hashtag"}


def table(root: str, name: str) -> list[dict]:
    df = pd.read_parquet(f"{root}/{name}.parquet")
    return [{k: (None if pd.isna(v) else v) if not isinstance(v, (list, tuple)) else v
             for k, v in row.items()} for row in df.to_dict("records")]


def big(s):
    if s is None or not INT.fullmatch(s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def boolean(s):
    return {"True": True, "False": False}.get(s)


def ts(s):
    if s is None or not TS.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S.%f" if "." in s else "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def lst(s):
    if s is None:
        return None
    try:
        v = ast.literal_eval(s)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    if isinstance(v, list) and all(isinstance(x, str) for x in v):
        return v
    return None


def na(s):
    return None if s == "NA" else s


def decode_post(r: dict) -> dict:
    return {
        "id_post": big(r["id_post"]), "user_id": big(r["user_id"]),
        "post_unique_code": r["post_unique_code"], "post_url": r["post_url"],
        "video": boolean(r["video"]), "audio_inclusion": boolean(na(r["audio_inclusion"])),
        "tagged_users": lst(r["tagged_users"]), "view_count": big(na(r["view_count"])),
        "comment_count": big(r["comment_count"]), "like_count": big(r["like_count"]),
        "hashtag": lst(na(r["hashtag"])), "upload_ts": big(r["upload_ts"]),
        "audit_ts": ts(r["audit_ts"]), "landed_file": r["landed_file"],
    }


def decoded_posts(root: str) -> list[dict]:
    return [decode_post(r) for r in table(root, "landed_posts")]


def _key_desc(v):
    """Sort key where None is the smallest value."""
    return (v is not None, v)


def latest_posts(posts: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for p in posts:
        if p["audit_ts"] is None:
            continue
        k = (p["audit_ts"], p["landed_file"], _key_desc(p["like_count"]))
        cur = best.get(p["post_unique_code"])
        if cur is None or k > cur[0]:
            best[p["post_unique_code"]] = (k, p)
    return {code: v[1] for code, v in best.items()}


def utc_day(seconds):
    if seconds is None:
        return None
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)).date()


def split_hashtags(caption):
    """The extractor's rule, written with Python's own string methods."""
    if caption is None or len(caption) == 0:
        return None
    pieces = caption.split("#")[1:]
    return [p.split("\n")[0].strip(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85" + "".join(
        chr(c) for c in [0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
        for p in pieces]


def tags_of(p):
    return sorted({t for t in (p["hashtag"] or []) if t != ""})


def trending_hashtags_daily(root: str, k: int = 10):
    counts: Counter = Counter()
    for p in latest_posts(decoded_posts(root)).values():
        day = utc_day(p["upload_ts"])
        if day is None:
            continue
        for t in tags_of(p):
            counts[(day, t)] += 1
    by_day = defaultdict(list)
    for (day, t), n in counts.items():
        by_day[day].append((n, t))
    out = []
    for day, items in by_day.items():
        items.sort(key=lambda x: (-x[0], x[1]))
        for i, (n, t) in enumerate(items[:k]):
            out.append((day, i + 1, t, n))
    return out


def hashtag_cooccurrence(root: str):
    pairs: Counter = Counter()
    for p in latest_posts(decoded_posts(root)).values():
        tags = tags_of(p)
        for i in range(len(tags)):
            for j in range(i + 1, len(tags)):
                pairs[(tags[i], tags[j])] += 1
    return [(a, b, n) for (a, b), n in pairs.items() if n >= 2]


def hashtag_first_seen(root: str):
    first = {}
    counts: Counter = Counter()
    for p in latest_posts(decoded_posts(root)).values():
        for t in tags_of(p):
            counts[t] += 1
            k = (p["upload_ts"] is None, p["upload_ts"] if p["upload_ts"] is not None else 0, p["post_unique_code"])
            if t not in first or k < first[t][0]:
                first[t] = (k, p)
    out = []
    for t, (_, p) in first.items():
        up = None if p["upload_ts"] is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=p["upload_ts"])
        out.append((t, up, p["post_unique_code"], p["user_id"], counts[t]))
    return out


def top_tagged_users(root: str, k: int = 20):
    posts: Counter = Counter()
    taggers = defaultdict(set)
    for p in latest_posts(decoded_posts(root)).values():
        for u in set(p["tagged_users"] or []):
            posts[u] += 1
            taggers[u].add(p["user_id"])
    ranked = sorted(posts.items(), key=lambda x: (-x[1], x[0]))[:k]
    return [(i + 1, u, n, len({t for t in taggers[u] if t is not None})) for i, (u, n) in enumerate(ranked)]


def latest_post_observation(root: str):
    posts = decoded_posts(root)
    obs = defaultdict(set)
    for p in posts:
        if p["audit_ts"] is not None:
            obs[p["post_unique_code"]].add(p["audit_ts"])
    out = []
    for code, p in latest_posts(posts).items():
        out.append((code, p["user_id"], p["video"], p["view_count"], p["comment_count"], p["like_count"],
                    p["hashtag"], p["upload_ts"], p["audit_ts"], len(obs[code])))
    return out


def curate_posts(root: str, legacy: bool = False):
    out = []
    for p in decoded_posts(root):
        v = p["view_count"]
        like = None if not v or p["like_count"] is None else p["like_count"] * 100.0 / v
        comment = None if not v or p["comment_count"] is None else p["comment_count"] * 100.0 / v
        day = utc_day(p["upload_ts"])
        out.append((p["id_post"], p["post_unique_code"], p["post_url"], p["video"], p["audio_inclusion"],
                    v, p["comment_count"], p["like_count"], p["hashtag"], p["audit_ts"], like,
                    like if legacy else comment,
                    day.year if day else None, day.month if day else None, day.day if day else None))
    return out


def heavy_hitter_counts(root: str):
    rows = [p for p in decoded_posts(root) if p["hashtag"] is not None]
    counts: Counter = Counter()
    for p in rows:
        for t in set(p["hashtag"]):
            if t:
                counts[t] += 1
    return len(rows), counts


def distinct_per_day(root: str):
    tags, codes, tagged = defaultdict(set), defaultdict(set), defaultdict(set)
    for p in decoded_posts(root):
        day = utc_day(p["upload_ts"])
        for u in p["tagged_users"] or []:
            tagged[day].add(u)
        if p["hashtag"] is None:
            continue
        codes[day].add(p["post_unique_code"])
        for t in p["hashtag"]:
            if t:
                tags[day].add(t)
    return tags, codes, tagged


def latest_usernames(root: str) -> dict:
    best = {}
    for u in table(root, "landed_users"):
        uid, at = big(u["id_num"]), ts(u["audit_ts"])
        if uid is None or at is None:
            continue
        k = (at, u["landed_file"], _key_desc(u["username"]))
        if uid not in best or k > best[uid][0]:
            best[uid] = (k, u["username"])
    return {uid: v[1] for uid, v in best.items()}


def tag_edges(root: str) -> set:
    names = latest_usernames(root)
    edges = set()
    for p in decoded_posts(root):
        owner = names.get(p["user_id"])
        if owner is None:
            continue
        for t in p["tagged_users"] or []:
            if t is not None and t != owner:
                edges.add((owner, t))
    return edges


def components(edges: set) -> list:
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    out = []
    for members in groups.values():
        least = min(members)
        out.extend((v, least, len(members)) for v in members)
    return out


def pagerank(edges: set, damping: float = 0.85, iterations: int = 1000) -> dict:
    vertices = sorted({v for e in edges for v in e})
    index = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    out = defaultdict(list)
    for a, b in edges:
        out[index[a]].append(index[b])
    score = [1.0 / n] * n
    for _ in range(iterations):
        nxt = [(1 - damping) / n] * n
        dangling = sum(score[i] for i in range(n) if i not in out)
        for i, targets in out.items():
            share = damping * score[i] / len(targets)
            for j in targets:
                nxt[j] += share
        for j in range(n):
            nxt[j] += damping * dangling / n
        score = nxt
    return dict(zip(vertices, score))


def fetch_reason(payload):
    try:
        doc = json.loads(payload)
    except (ValueError, TypeError):
        return "unparsable", None
    if not isinstance(doc, dict):
        return "unparsable", None
    g = doc.get("graphql")
    user = g.get("user") if isinstance(g, dict) else None
    if not isinstance(user, dict):
        return "no_user", None
    uid = user.get("id")
    uid = str(uid) if isinstance(uid, (int, str)) and not isinstance(uid, bool) else None
    if uid is None or not re.fullmatch(r"[0-9]+", uid):
        return "no_id", None
    return None, user


def profiles(root: str):
    """Distinct captures: (capture_id, run_id, ord, captured_at, reason, user, payload length)."""
    seen = {}
    for r in table(root, "profile_docs"):
        if r["capture_id"] in seen:
            continue
        reason, user = fetch_reason(r["payload"])
        at = r["captured_at"]
        at = at.tz_convert("UTC").tz_localize(None).to_pydatetime() if hasattr(at, "tz_convert") else at
        seen[r["capture_id"]] = (r["capture_id"], r["run_id"], r["ord"], at, reason, user, len(r["payload"]))
    return list(seen.values())


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def split_caption(caption):
    if caption is None or len(caption) == 0:
        return None
    return [p.split("\n")[0].strip() for p in caption.split("#")[1:]]


def extracted(root: str):
    valid = [p for p in profiles(root) if p[4] is None]
    by_run = defaultdict(list)
    for p in valid:
        by_run[p[1]].append(p)
    users, accounts, business, posts, captions, seq_rows = [], [], [], [], [], []
    for run, caps in by_run.items():
        caps.sort(key=lambda p: p[2])
        biz = 0
        post_no = 0
        for rank, (cid, _, ordv, at, _, u, _) in enumerate(caps, start=1):
            uid = int(u["id"])
            users.append((run, rank, uid, u.get("username"), u.get("full_name"), u.get("external_url"), at))
            accounts.append((run, rank, uid, _get(u, "edge_followed_by", "count"), _get(u, "edge_follow", "count"),
                             u.get("is_private"), u.get("is_verified"), u.get("profile_pic_url"),
                             _get(u, "edge_owner_to_timeline_media", "count"), u.get("country_block"),
                             u.get("is_business_account"), at))
            if u.get("is_business_account") is True:
                biz += 1
                business.append((run, biz, uid, u.get("external_url"), u.get("business_category_name"),
                                 u.get("business_contact_method"), u.get("business_address_json"),
                                 u.get("business_email"), u.get("business_phone_number"), at))
            for pos, edge in enumerate(_get(u, "edge_owner_to_timeline_media", "edges") or []):
                post_no += 1
                n = edge.get("node") or {}
                video = n.get("is_video")
                tagged = [_get(e, "node", "user", "username") for e in (_get(n, "edge_media_to_tagged_user", "edges") or [])]
                caption_edges = _get(n, "edge_media_to_caption", "edges") or []
                caption = _get(caption_edges[0], "node", "text") if caption_edges else None
                tags = split_caption(caption)
                code = n.get("shortcode")
                posts.append((run, post_no, uid, code, f"https://www.instagram.com/p/{code}/", video,
                              n.get("has_audio") if video else None, tagged or None,
                              n.get("video_view_count") if video else None,
                              _get(n, "edge_media_to_comment", "count"), _get(n, "edge_liked_by", "count"),
                              tags, n.get("taken_at_timestamp"), at))
                captions.append((cid, pos, code, tags))
                seq_rows.append(((run, ordv, pos), cid, pos))
    seq_rows.sort()
    seq = [(cid, pos, i + 1) for i, (_, cid, pos) in enumerate(seq_rows)]
    return {"users": users, "accounts": accounts, "business": business, "posts": posts,
            "captions": captions, "seq": seq}
