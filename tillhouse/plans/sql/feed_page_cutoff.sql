SELECT crawl_id, category, page_no, len(items)::INTEGER AS item_count, status FROM judged_pages
