"""Small labelled web pages to train main-text extraction, made up for this purpose.

``data-main="1"`` opens the article's content and ``data-main="0"`` closes it
again for an element inside; all other elements take their parent's label.
"""

_SAY = "A longer sentence, as articles have them, with commas and a full stop. "

PAGES = (
    f"""<html><body><nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
    <div class="ad">Buy now and save.</div><article data-main="1"><h1>Title</h1><p><b>{_SAY}</b></p><p>{_SAY * 3}</p>
    <p>Short</p></article><footer>&copy; site &middot; {_SAY}</footer></body></html>""",
    f"""<html><body><header><h1>Site name</h1><a href="/">Home</a></header><div id="menu"><a href="/x">X</a></div>
    <div id="content" data-main="1"><h2>Title</h2><p>{_SAY * 2}</p><ul><li>First point.</li><li>Second point.</li></ul>
    <div class="share" data-main="0"><a href="/s">Share</a></div></div>
    <div class="sidebar"><h3>Related</h3><p>{_SAY}</p></div><div class="footer"><p>All rights reserved.</p></div></body></html>""",
    f"""<html><body><div class="cookie-notice"><p>We use cookies. {_SAY}</p><button>OK</button></div>
    <main data-main="1"><h1>Title</h1><p>{_SAY * 4}</p><blockquote>{_SAY}</blockquote><table><tr><td>1</td><td>2</td></tr></table>
    <section id="comments" data-main="0"><h2>Comments</h2><div class="comment"><p>{_SAY * 2}</p></div></section></main>
    <aside><p>{_SAY * 2}</p></aside><footer><p>{_SAY}</p></footer></body></html>""",
    f"""<html><body><div class="top-banner">{_SAY}</div><div class="post"  data-main="1"><h1>Title</h1><div><p>{_SAY * 2}</p>
    <p>{_SAY}<a href="/l">a link</a></p></div></div><form action="/f"><label>Your mail</label><p>{_SAY}</p></form>
    <div class="comments"><p>{_SAY * 2}</p><p>Nice!</p></div></body></html>""",
    f"""<html><body><div><div data-main="1"><p>{_SAY * 5}</p><p>{_SAY * 2}</p></div>
    <div><a href="/1">One</a> <a href="/2">Two</a></div></div><div class="newsletter"><p>{_SAY}</p></div></body></html>""",
    f"""<html><body><nav><a href="/">Home</a></nav><article data-main="1"><p>Yes.</p>
    <aside data-main="0"><p>{_SAY}</p></aside><div class="advert" data-main="0"><p>{_SAY}</p></div><p>{_SAY}</p>
    <nav data-main="0"><a href="/n">Next</a></nav><footer data-main="0">Filed under news.</footer></article></body></html>""",
    f"""<html><body><div role="banner">{_SAY}</div><article data-main="1"><h1>T</h1><p></p><pre>code</pre><p><a href="/z">Only a link</a></p>
    <form data-main="0"><p>Subscribe</p></form></article><div class="disclaimer notice"><p>{_SAY * 2}</p></div></body></html>""",
    """<html><body><nav><a href="/">Home</a></nav><div class="ad">Save.</div><footer>&copy; site</footer></body></html>""",
    f"""<html><body><p data-main="1">{_SAY * 3}</p><p data-main="1">{_SAY}</p></body></html>""",
    f"""<html><body><div class="header"><a href="/">Home</a></div><h1 data-main="1">Title</h1><p data-main="1">{_SAY * 2}</p>
    <p data-main="1">{_SAY}</p><p data-main="1">Brief.</p><div class="footer">{_SAY}</div></body></html>""",
    f"""<html><body><div id="nav"><ul><li><a href="/1">One</a></li></ul></div><div><div data-main="1"><h1>Title</h1><p>{_SAY * 3}</p>
    <ol><li>{_SAY}</li><li>Two.</li></ol></div></div><div class="related"><h3>More</h3><ul><li><a href="/m">More</a></li></ul></div></body></html>""",
    f"""<html><body><section class="story" data-main="1"><h2>Title</h2><p>{_SAY}</p><p>{_SAY * 2}</p></section>
    <section class="discussion"><h3>Replies</h3><p>{_SAY}</p><ul><li>{_SAY}</li></ul></section><aside class="widget"><h3>Tips</h3><p>{_SAY}</p></aside></body></html>""",
    f"""<html><body><h2 data-main="1">Title</h2><p data-main="1">{_SAY * 2}</p><ul data-main="1"><li>A point.</li></ul></body></html>""",
)
