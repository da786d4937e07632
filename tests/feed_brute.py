"""A plain sequential reading of a paged feed, used to check the Spark versions."""

from collections import defaultdict


def brute_feed(pages):
    """pages: dicts with fetch_id, account_id, fetched_at, page, per_page, keys (list of visitor keys).

    Returns (taken rows (fetch_id, page, pos, account_id, key), passes {fetch_id: (before, after, n)}).
    """
    by_pass = defaultdict(dict)
    starts, accounts = {}, {}
    for p in pages:
        by_pass[p["fetch_id"]].setdefault(p["page"], p)
        starts[p["fetch_id"]] = min(starts.get(p["fetch_id"], p["fetched_at"]), p["fetched_at"])
        accounts[p["fetch_id"]] = p["account_id"]
    checkpoint = {}
    taken, passes = [], {}
    for fetch_id in sorted(by_pass, key=lambda f: (accounts[f], starts[f], f)):
        account = accounts[fetch_id]
        has_cp, cp = account in checkpoint, checkpoint.get(account)
        mine = []
        for number in sorted(by_pass[fetch_id]):
            page = by_pass[fetch_id][number]
            stop = False
            for pos, key in enumerate(page["keys"]):
                if has_cp and cp is not None and key == cp:
                    stop = True
                    break
                mine.append((fetch_id, number, pos, account, key))
            if stop or len(page["keys"]) < page["per_page"]:
                break
        if mine:
            checkpoint[account] = mine[0][4]
        taken.extend(mine)
        passes[fetch_id] = (cp, checkpoint.get(account), len(mine))
    return taken, passes
