from cardpulse.llm.main_text import main_text, page_blocks


def test_marked_article():
    page = (
        "<head><title>t</title><script>'<p>no</p>'</script></head><body><header>top</header><nav>menu</nav>"
        "<main><header><h1>Title &amp; more</h1></header><p>one<br>two  <b>th</b>ree<aside>beside</aside>"
        "<form><p>field</form><p class='lead'>a &lt; b</p><!-- <p>old</p> --><div id=comments><p>said</p></div>"
        "</main><div class='cookie-notice'>we</div><footer>end</footer>"
    )
    assert page_blocks(page) == (["Title & more", "one two three", "a < b"], True)


def test_names_of_wrappers_and_headings_do_not_cost_the_article():
    article = "<article><h2 id='related-work'>Related work</h2><section id=search><h3>Search</h3><p>text</section></article>"
    want = ["Related work", "Search", "text"], True
    for wrapper in ("<div class='page has-sidebar'>", "<div class='row sidebar'>", "<form id=page>", "<main><div class='x social'>"):
        assert page_blocks(f"<body><div class=menu>m</div>{wrapper}<p>x</p>{article}<p>y</p></div></form>") == want
    comments = "<div id=comments><p>c</p><article>said</article></div><div class='Cookie-Notice'>we</div>"
    assert page_blocks(f"{article}{comments}") == want
    teaser = "<div class=sidebar><article>teaser</article></div>"
    assert page_blocks(f"<p>{'long text ' * 9}</p>{teaser}") == ([("long text " * 9).strip(), "teaser"], False)


def test_host_boilerplate_of_pages_without_article(spark):
    shared = "welcome to this site where everything is about gardens"
    rows = [(i, f"https://a.example/{i}", f"<div>{shared}</div><p>own{i} text{i} here{i}</p>") for i in range(8)]
    rows += [(20, None, None), (21, "b", ""), (22, "b", f"<p>{shared}</p>"), (23, "c", "<article><p>" + "w " * 50_000 + "</article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.main_text for r in main_text(pages, slice_pages=4).collect()}
    assert all(found[i] == f"own{i} text{i} here{i}" for i in range(8))
    assert (found[20], found[21], found[22]) == ("", "", shared) and len(found[23]) == 99_999
    assert main_text(pages.limit(0)).count() == 0


def test_boilerplate_is_found_over_the_whole_host(spark):
    notes = ["this garden note number %d is shown on pages far from each other" % n for n in range(8)]
    rows = [(i, f"https://a.example/{i}", f"<p>{notes[i % 8]}</p><p>own{i}</p>") for i in range(180)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert all(r.main_text == f"own{r.page_id}" for r in main_text(pages, slice_pages=4).collect())


def test_phrases_and_articles_that_few_pages_share_stay(spark):
    article = " ".join(f"word{n}" for n in range(60))
    phrase = "at the end of the day we"
    about = " ".join(f"about{n}" for n in range(25))
    own = [f"{article} one", f"{article} two", *[f"page{i} says {phrase} count{i}" for i in range(2, 12)]]
    rows = [(i, f"https://a.example/{i}", f"<p>{text}</p><p>{about}</p><p>{i} {about} {i}</p>") for i, text in enumerate(own)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert all(r.main_text == f"{own[r.page_id]}\n{r.page_id} {r.page_id}" for r in main_text(pages).collect())
