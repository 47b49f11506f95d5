"""Planning, fetching and auditing of the requests that make up a crawl."""
